"""Removal of repeated passages, found as windows of three consecutive lines.

Each window of three consecutive lines is hashed; a window that also starts
earlier (in a document with a smaller id, or earlier in the same one) covers its
three lines, and covered lines are removed.  Overlapping windows merge, so a
repeated passage of any length goes as a whole while its first occurrence stays.

Lines without a word are skipped when windows are formed and are kept in the text.
White space around a line does not count.

Defined cases: a null text stays null; texts under three lines are left alone;
rows that repeat an id and its text are one document and get the same result;
a null id sorts before all others; an empty table gives an empty result.  The
input row travels in the struct ``document``, so its columns never clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import materialize, read_table

_NO_ID = -(2 ** 63)


def _with_key(docs: DataFrame) -> DataFrame:
    """``document`` and its key: the id and a hash of the text."""
    return docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.xxhash64("text").alias("print"))


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: document key, the window's position, and its hash."""
    lines = _with_key(docs).select("id", "print", F.expr(r"""
        filter(transform(split(document.text, '\n'), l -> btrim(l, ' \t\n\u000b\f\r')), l -> l != '')""").alias("lines"))
    return lines.where(F.size("lines") >= 3).select("id", "print", F.posexplode(F.expr("""
        transform(sequence(0, size(lines) - 3), i -> struct(
            xxhash64(lines[i], lines[i + 1], lines[i + 2]) AS a,
            hash(lines[i], lines[i + 1], lines[i + 2]) AS b))""")).alias("position", "window"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``document`` (the input row), ``text`` without repeated passages, ``n_lines`` and ``n_removed``."""
    windows = line_windows(docs)
    place = F.struct("id", "print", "position")
    # Written, so that the join below shuffles both sides and can split a window that very many documents share.
    repeated = materialize(
        windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("window", "first"), "repeated-windows")
    later = windows.join(repeated, "window").where(place > F.col("first"))
    covered = later.groupBy("id", "print").agg(F.collect_set("position").alias("starts"))
    joined = _with_key(docs).join(covered, ["id", "print"], "left")
    cut = joined.select("document", "starts", F.split("document.text", "\n").alias("lines")).select(
        "document", "starts", "lines",
        F.when(F.col("starts").isNotNull(), F.expr(r"""
            filter(sequence(0, size(lines) - 1), i -> btrim(lines[i], ' \t\n\u000b\f\r') != '')""")).alias("filled"))
    removed = cut.select("document", "lines", F.expr("""
        transform(array_distinct(flatten(transform(starts, s -> array(s, s + 1, s + 2)))), k -> filled[k])
        """).alias("removed"))
    return removed.select(
        "document",
        F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(F.expr("""
            array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\n')
            """)).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that stand earlier in the corpus."""
    result = remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return result.select("document.doc_id", "text", "n_lines", "n_removed")
