"""Session settings and working folders.

Working tables (checkpoints, stores written by jobs, stream state) live under
the shared folder that the cluster names in ``spark.checkpoint.dir``.  The
folder is read from the session; :func:`ensure_checkpoint_dir` only sets one
when the session has none, as in local test runs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WRITING = {
    # shuffle files go with the write that needed them, not when the driver next collects garbage
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # the JVM doesn't compile methods above this size; Spark then splits the work into smaller ones
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
#: Tables written inside the innermost open :func:`scratch`.
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("written", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "outcomelab",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the operators are written for.

    Adaptive execution re-plans shuffles at run time (partition coalescing and
    skew splitting), and the session time zone is UTC so that day and hour
    buckets are UTC buckets.  The web UI stays off.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # the JVM doesn't compile methods above this size; Spark then splits the work into smaller ones
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="outcomelab-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/outcomelab/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Settings for writing a table, in force until the block ends."""
    before = {key: spark.conf.get(key, None) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Cut lineage by writing the rows as a Parquet table in the shared checkpoint folder.

    Used before repeated or iterative work, so that a lost executor costs a
    re-read of the written table rather than a recomputation of the whole plan.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    tables = _written.get()
    if tables is not None:
        tables.append((spark, path))
    with writing(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch() -> Iterator[Callable[..., DataFrame]]:
    """Deletes the tables that :func:`materialize` writes inside when the block ends.

    It gives a function like ``materialize`` for results that stay.  Whatever leaves the
    block must have been written by that function, since it may read deleted tables otherwise.
    """
    outer, own = _written.get(), []
    inside = _written.set(own)

    def keep(df: DataFrame, purpose: str = "result") -> DataFrame:
        token = _written.set(outer)
        try:
            return materialize(df, purpose)
        finally:
            _written.reset(token)

    try:
        yield keep
    finally:
        _written.reset(inside)
        for spark, path in own:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows when the scan yields fewer partitions than the cluster has cores.

    Per-row decoding (JSON, CSV) is CPU-bound; an input held in a few large
    row groups would otherwise decode in a few tasks.  Large inputs already
    arrive in many splits and pass through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
