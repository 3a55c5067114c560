"""Resolve an append log to one row per key: the latest write wins.

The resolution is a single hash-partitioned aggregation of
``max(struct(write_time, value columns...))`` per key.  The aggregate is
partially computed on the map side, so a hot key (one id written millions of
times) is reduced to one row per input partition before the shuffle instead of
landing whole in one task.  Ties on the write time fall to the greatest value
tuple in table order (strings by code point, null lowest, NaN highest), which
is exactly Spark's struct ordering; exact repeats collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order_columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_columns`` tuple.

    ``carry`` columns are returned from the same row but do not take part in
    the comparison unless also listed in ``order_columns``.
    """
    cols = list(dict.fromkeys([*order_columns, *carry]))
    # written as SQL text: one expression per call instead of one call per column
    packed = ", ".join(f"`{c}` AS c{i}" for i, c in enumerate(cols))
    out = df.groupBy(key).agg(F.expr(f"max(struct({packed}))").alias("_latest"))
    return out.selectExpr(f"`{key}`", *[f"_latest.c{i} AS `{c}`" for i, c in enumerate(cols)])


def without_keys(df: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` isn't among those of ``known``.

    Both sides are shuffled.  Keys take little room in files but much in memory, so by the files'
    size Spark would gather too many of them in the driver to broadcast them.
    """
    return df.join(known.select(key).distinct().hint("merge"), key, "left_anti")


def upsert_latest(log: DataFrame, key: str, write_time: str, value_columns: Sequence[str]) -> DataFrame:
    """The keyed store as of now: latest ``write_time`` per key, ties by value tuple."""
    resolved = latest_by_key(log, key, [write_time, *value_columns])
    return resolved.select(key, *value_columns, write_time)
