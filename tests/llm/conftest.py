import pytest

SCHEMA = "doc_id long, text string, row string, id long, spans string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "r", 7, "s") for i, t in rows], SCHEMA)

    return make
