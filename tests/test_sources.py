"""Bulk CSV lines, record keys and table writes."""

import csv
import datetime
import io

from pyspark.sql import functions as F

from outcomelab.functions.ids import record_key
from outcomelab.sources.tables import read_current, write_version
from outcomelab.spec import SURVEY as S

HEADER = ",".join(S.value_columns)


def test_record_keys_padded_and_distinct(spark):
    ts = [datetime.datetime(2026, 1, 11, 3, 4, 5), datetime.datetime(2026, 11, 1, 3, 4, 5)]
    df = spark.createDataFrame([(t, "h") for t in ts] + [(ts[0], "")], "ts timestamp, origin string")
    keys = [r.k for r in df.select(record_key(F.col("ts"), F.col("origin"), F.lit(1)).alias("k")).collect()]
    assert keys == ["20260111030405-h-1", "20261101030405-h-1", "20260111030405-unknown-1"]


def test_versioned_table_reads_latest_complete(spark, tmp_path):
    path = str(tmp_path / "snap")
    write_version(spark.range(3), path)
    write_version(spark.range(5), path)
    assert read_current(spark, path).count() == 5


def test_write_after_a_failed_attempt(spark, tmp_path):
    from outcomelab.sources.tables import read_current, write_version
    (tmp_path / "t" / "v=1" / "_temporary").mkdir(parents=True)  # what a write that failed leaves
    assert write_version(spark.range(3), str(tmp_path / "t")) == 2
    assert read_current(spark, str(tmp_path / "t")).count() == 3


def test_text_after_a_json_body(spark):
    from outcomelab.functions.envelopes import decode_envelope
    body = '{"id": "input", "arguments": {"sex": "Male"}}'
    rows = spark.createDataFrame([(1, body), (2, body + " trailing"), (3, body + ", " + body), (4, body + "\n")], "k int, body string")
    got = {r.k: r.parse_ok for r in decode_envelope(rows, "body", ["k"], ["sex"], []).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}
