"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before it left.  Its result is written as Parquet and read again as the next one's
``docs``.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm.line_dedup import remove_repeated_lines
from outcomelab.llm.ngram_join import keep_first
from outcomelab.llm.packing import pack
from outcomelab.llm.quality_rules import keep_good
from outcomelab.llm.secret_scan import redact
from outcomelab.session import read_table, scratch


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that stand earlier in the corpus, and documents of which no word is left."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    row = F.struct(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return remove_repeated_lines(docs).select(F.inline(F.when(left, F.array(row))))  # a filter would cut the texts again


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 % of its five-word shingles."""
    return keep_first(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials by a mark."""
    clean = redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences with the sources' proportions."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("secret scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        with scratch() as keep:
            docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
