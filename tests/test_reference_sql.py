"""Spark jobs against the DuckDB statements of what they return, on the smallest tables."""

import datetime
import math

import duckdb
import pytest

from firmmatch.plans import jobs
from firmmatch.plans.reference_sql import BY_QUERY

TABLES = ("crm_company", "incoming_list", "list_files", "load_ledger", "company_alias", "company_snapshot", "build_audit", "run_history")


def _value(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 12)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.execute(BY_QUERY[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, f"{name}_job")(spark, folder).collect()]
    assert _norm(got) == _norm(expected)


def test_odd_tables_record_status(spark, data_dir):
    folder = data_dir.rstrip("/") + "/odd"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.execute(BY_QUERY["record_status"]).fetchall()
    got = [tuple(r) for r in jobs.record_status_job(spark, folder).collect()]
    assert _norm(got) == _norm(expected)
