"""Quoted lists read in many small blocks, against Python's own CSV reader."""

import csv
import io
import os
import random

import pytest

from firmmatch.schemas import LIST_COLUMNS


def expected(stem, text):
    rows = csv.DictReader(io.StringIO(text, newline=""))
    return [(stem, n, *[row.get(c) or None for c in LIST_COLUMNS]) for n, row in enumerate(rows, 1)]


def parsed(rows):
    return sorted((r.source_file, r.row_num, *[r[c] or None for c in LIST_COLUMNS]) for r in rows.collect())


def test_delivered_lines(spark, data_dir):
    from firmmatch.plans.jobs import stamp_rows_job

    lines = spark.read.parquet(f"{data_dir}/sf0.01/delivered_line.parquet").orderBy("line_id").collect()
    texts = {}
    for r in lines:
        texts.setdefault(r.source_file, []).append(r.line)
    want = sorted(row for stem, text in texts.items() for row in expected(stem, "\n".join(text) + "\n"))
    assert parsed(stamp_rows_job(spark, f"{data_dir}/sf0.01")) == want and len(want) > 1000
