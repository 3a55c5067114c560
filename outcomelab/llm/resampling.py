"""Draws documents that resemble a target corpus, by importance weights over hashed n-grams.

A table of 256 bytes lower-cases A to Z and blanks all that separates words, so a UTF-8
text falls into words without being decoded.  An n-gram's CRC-32 continues that of the
n-gram one word shorter, and its remainder is the n-gram's bucket.  Counters reduce the
buckets of both corpora to one table of fixed size.  A bucket that the target fills more
often than the documents do gains weight.  A document's weight is the sum over its n-grams,
and random noise (Gumbel, from a hash of seed and id) makes taking the highest scores a
draw without replacement in proportion to the weights.

Long texts are read piece by piece.  The draw sorts by score in ranges, so no task sees
all scores.

Defined cases: a null text has no words; a document without words weighs 0; a null id is
hashed as an empty one and comes first among equal scores; repeated rows are drawn one by
one; empty tables give an empty result or weights against an empty target.  Only the named
columns are read, so others never clash.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.session import materialize, read_table

BUCKETS, WORDS = 10_000, 3
_PIECE = 1 << 20
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_TABLE = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def ngrams(text: bytes, most: int = WORDS) -> Iterator[tuple[int, list[int]]]:
    """For pieces of a text: the number of words, and the CRC-32 of each run of up to ``most`` words that ends there."""
    text, at, last = text.translate(_TABLE), 0, []
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        at = end
        words = last + new
        if not new:
            continue
        sums = list(map(crc32, words))
        found = sums[len(last):]
        spaced = [b" " + w for w in words]
        for more in range(1, most):
            sums = list(map(crc32, spaced[more:], sums))
            found += sums[max(len(last) - more, 0):]
        yield len(new), found
        last = words[len(words) - most + 1:] if len(words) >= most else words


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part, [t or b"" for t in part.column(column).cast(pa.large_binary()).to_pylist()]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams in each bucket over the column ``text``; tasks send one row for each bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for _, part in _texts(batches, 0):
            for text in part:
                for _, found in ngrams(text):
                    counts.update((np.array(found, np.uint32) % np.uint32(buckets)).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


@dataclass
class Gains:
    """What an n-gram of each bucket adds to a document's weight, in thousandths."""

    by_bucket: np.ndarray

    @classmethod
    def of(cls, documents: np.ndarray, target: np.ndarray) -> Gains:
        size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
        return cls(np.array([
            math.floor(1000 * math.log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
            for s, t in zip(documents.tolist(), target.tolist())], np.int64))


def _noise(seed: int, key: object) -> int:
    share = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((share + 0.5) / 2 ** 32)))


def score(docs: DataFrame, gains: Gains, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.uint32(len(gains.by_bucket))
        for part, texts in _texts(batches, 1):
            rows = []
            for key, text in zip(part.column(0).to_pylist(), texts):
                words = features = weight = 0
                for count, found in ngrams(text):
                    words, features = words + count, features + len(found)
                    weight += int(gains.by_bucket[np.array(found, np.uint32) % size].sum())
                rows.append((words, features, weight, weight + _noise(seed, key)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """The scores of every document and ``rank``: its place among those drawn, null where it isn't.

    ``percent`` of the documents with at least ``least_words`` words are drawn; smaller ids win ties.
    """
    gains = Gains.of(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = materialize(score(docs, gains, seed).withColumn("open", F.col("n_words") >= least_words), "importance")
    order = [F.desc("open"), F.desc("score"), F.asc("doc_id")]
    # The number of a row holds its range in the upper bits and its place there in the lower 33.
    placed = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "importance-order")
    stretch = F.shiftright("row", 33)
    sizes = placed.groupBy(stretch.alias("stretch")).agg(F.count("*").alias("n"), F.count_if("open").alias("open"))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    begins = sizes.select("stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"), F.floor(
        F.sum("open").over(Window.partitionBy(F.lit(1))) * percent / 100).alias("drawn"))
    rank = F.col("begin") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("stretch", stretch).join(F.broadcast(begins), "stretch").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"), "n_words")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and the 5 % that are drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
