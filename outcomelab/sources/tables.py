"""The keyed store and report tables on shared storage.

Writes go through Spark's file committers.  Jobs that replace a table's
contents write a new numbered version next to the old ones and readers take
the highest complete version (one holding ``_SUCCESS``), so a reader never
sees a half-written replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from outcomelab.session import writing


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def table_reset(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make ``path`` an empty table with the declared schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def table_append(df: DataFrame, path: str) -> None:
    """Append rows; earlier files are never touched, duplicates are kept."""
    df.write.mode("append").parquet(path)


def _versions(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a complete version."""
    return bool(_versions(spark, path))


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None, storage_format: str = "parquet") -> int:
    """Write ``df`` as the next version of the table at ``path`` and return its number.

    The number of a write that failed isn't used again, so its leftovers don't block the next one.
    """
    version = max(_versions(df.sparkSession, path, complete=False), default=0) + 1
    w = df.write.mode("errorifexists").format(storage_format)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with writing(df.sparkSession):
        w.save(f"{path}/v={version}")
    return version


def current_path(spark: SparkSession, path: str) -> str:
    """The folder of the highest complete version of a versioned table."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return f"{path}/v={versions[-1]}"


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The highest complete version of a versioned table; a partitioned one without rows needs its ``schema``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_path(spark, path))
