"""Raw CSV files of a folder as numbered lines.

Large files are split over several tasks, and only the first part holds the header.  Every
line therefore gets its number in the file: its place in its part, plus the lines of the
parts before it, which are counted first (one row for each part of a file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` for all files of a folder; only line feeds end lines."""
    text = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    parts = text.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return text.join(begins, ["file_name", "part"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
