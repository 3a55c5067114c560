"""Temporary tables."""

import os
import time

from outcomelab.session import materialize, scratch, writing


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_scratch_deletes_only_what_was_written_inside(spark):
    before = materialize(spark.range(3))
    with scratch() as keep:
        part = materialize(spark.range(5))
        with scratch() as keep_inside:
            inner = materialize(part.where("id > 0"))
            passed_on = keep_inside(inner)
            inner_folder = _folder(inner)
        assert not os.path.exists(inner_folder) and passed_on.count() == 4
        folders = [_folder(part), _folder(passed_on)]
        result = keep(passed_on.where("id > 1"))
    assert not any(map(os.path.exists, folders))
    assert (before.count(), result.count()) == (3, 3)


def _shuffle_files(spark):
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in found.mkString("\n").split("\n") if "shuffle_" in name}


def test_written_tables_leave_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = _shuffle_files(spark), spark.conf.get(key)
    counts = materialize(spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count())
    ends = time.monotonic() + 5
    while _shuffle_files(spark) - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert counts.count() == 7 and spark.conf.get(key) == setting
    with writing(spark):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == setting


def test_large_generated_methods_are_split_while_writing(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    setting = spark.conf.get(key)
    spark.conf.set(key, "65535")
    try:
        with writing(spark):
            assert spark.conf.get(key) == "8000"
        assert spark.conf.get(key) == "65535"
    finally:
        spark.conf.set(key, setting)
