"""The shared record store, files read as numbered lines, and the loop from loading to scoring."""

import os

import pytest
from pyspark.sql import functions as F
from outcomelab.session import read_table
from outcomelab.sources.csv_files import read_lines
from outcomelab.sources.record_store import RecordStore
from outcomelab.spec import SURVEY as S
from tests.compare import rows_of_spark


@pytest.fixture
def folder(spark, sf_dir, tmp_path):
    """The bulk lines as files."""
    files = {}
    for r in read_table(spark, sf_dir, "survey_csv").orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    (tmp_path / "files").mkdir()
    for name, lines in files.items():
        (tmp_path / "files" / name).write_bytes("".join(line + "\n" for line in lines).encode())
    return str(tmp_path / "files")


def test_lines_of_files_that_several_tasks_read(spark, sf_dir, folder):
    want = rows_of_spark(read_table(spark, sf_dir, "survey_csv").select("file_name", "line_no", "line"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        lines = read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1 and max(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder)) > 60_000
        assert rows_of_spark(lines) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_batch_is_written_once(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path / "s"), S)
    assert store.log().count() == 0
    rows = spark.range(3).select(F.col("id").cast("string").alias("id"), F.lit("Yes").alias("heartdisease"))
    full = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in store.schema if f.name not in rows.columns])
    store.append(full, "a")
    store.append(full.unionByName(full), "a")
    store.append(full, "b")
    assert store.log().count() == 6 and RecordStore(spark, str(tmp_path / "s"), S).log().count() == 6
