"""Record keys and UTC calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_day(ts: Column) -> Column:
    return F.to_date(utc_wallclock(ts))


def record_key(ts: Column, origin: Column, seq: Column) -> Column:
    """``yyyyMMddHHmmss-origin-seq`` with zero-padded UTC time; ``unknown`` for an empty origin."""
    host = F.when(origin.isNull() | (origin == ""), F.lit("unknown")).otherwise(origin)
    return F.concat_ws("-", F.date_format(utc_wallclock(ts), "yyyyMMddHHmmss"), host, seq.cast("string"))
