"""Typed reads of the import's tables from a folder of Parquet tables (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from firmmatch.schemas import TABLE_SCHEMAS


class TableSet:
    """The import's input tables in one folder, read with pinned schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def master(self) -> DataFrame:
        return self.read("crm_company")

    def incoming(self) -> DataFrame:
        return self.read("incoming_list")

    def aliases(self) -> DataFrame:
        return self.read("company_alias")

    def list_files(self) -> DataFrame:
        return self.read("list_files")

    def ledger(self) -> DataFrame:
        return self.read("load_ledger")

    def snapshot(self) -> DataFrame:
        return self.read("company_snapshot")

    def audit(self) -> DataFrame:
        return self.read("build_audit")

    def run_history(self) -> DataFrame:
        return self.read("run_history")

    def delivered_lines(self) -> DataFrame:
        return self.read("delivered_line")

    def stored_verdicts(self) -> DataFrame:
        return self.read("record_verdict")


def shuffle_parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` evenly over ``spark.sql.shuffle.partitions`` parts.

    Used where the next step is CPU-heavy per row (scoring): an explicit repartition keeps its
    partition count, where an adaptive shuffle would merge partitions small in bytes into a handful
    of long tasks.
    """
    return df.repartition(shuffle_parts(df.sparkSession))


def distinct_records(incoming: DataFrame) -> DataFrame:
    """One row per (source_file, row_num): a file delivered again repeats identical rows."""
    return incoming.dropDuplicates(["source_file", "row_num"])


def loaded_records(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct records of the files in the ledger, with each file's load_seq."""
    files = ledger.select("source_file", "load_seq")
    return distinct_records(incoming.join(files, "source_file", "inner"))
