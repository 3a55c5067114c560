"""Language identification with hyperdimensional profiles.

Each letter has a random vector of ones and minus ones.  The vectors of three neighbouring
letters are rotated by their place and multiplied, which binds them into a vector of their
own for each three-letter sequence.  A text's sequences are added up (bundled), and the
texts of one language form its prototype in the same way.  Sequences that all languages
share say nothing about any, so the mean of the prototypes is taken off each.  A text gets
the language whose prototype has the highest cosine with its own vector.

Letters are compared without case; all that stands between words counts as one space.

Prototypes are learned from a sample: ``LEARNED`` labelled texts for each language, or all
where there are fewer.

Defined cases: a null text, or one without a letter, is ``und`` with a score of 0, and so is
every text where nothing could be learned; rows without a language, or without a text, teach
nothing; repeated rows are judged one by one; an empty table gives an empty result.  Only
the named columns are read, so others never clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import read_table

UNKNOWN = "und"
SIZE = 2048
#: Labelled texts that each language is learned from, about.
LEARNED = 20_000
_SYMBOLS = 4096
_PIECE = 1 << 20


@lru_cache(1)
def _letters() -> np.ndarray:
    """The symbol of each code point: 0 if it isn't a letter; letters far apart in Unicode may share one."""
    return np.array([1 + ord(chr(i).lower()[0]) % (_SYMBOLS - 1) if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)


@lru_cache(1)
def _vectors() -> list[np.ndarray]:
    """A random vector for each symbol, rotated for the first, second and third place."""
    vectors = np.random.default_rng(7).integers(0, 2, (_SYMBOLS, SIZE), np.int8) * np.int8(2) - np.int8(1)
    return [np.roll(vectors, place, axis=1) for place in (2, 1, 0)]


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-letter sequences of a text, as numbers, and how often each occurs."""
    found, counts, last = np.zeros(0, np.int64), np.zeros(0, np.int64), [0]
    for at in range(0, len(text), _PIECE):
        symbols = _letters()[np.frombuffer(text[at:at + _PIECE].encode("utf-32-le", "replace"), np.uint32)]
        symbols = np.concatenate((last, symbols, [0] * (at + _PIECE >= len(text))))
        symbols = symbols[np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0)))].astype(np.int64)
        last = symbols[-2:]
        if len(symbols) < 3:
            continue
        numbers = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
        both = np.concatenate((found, numbers))
        found, at_found = np.unique(both, return_inverse=True)
        counts = np.bincount(at_found, np.concatenate((counts, np.ones(len(numbers), np.int64)))).astype(np.int64)
    return found, counts


def bundle(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the vectors of these sequences."""
    total, (one, two, three) = np.zeros(SIZE, np.float32), _vectors()
    for at in range(0, len(found), 2048):
        some = found[at:at + 2048]
        bound = one[some // _SYMBOLS ** 2] * two[some // _SYMBOLS % _SYMBOLS] * three[some % _SYMBOLS]
        total += counts[at:at + 2048].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn(labelled: DataFrame, most: int = LEARNED) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes, from the columns ``doc_id``, ``text`` and ``lang``."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("learned")), F.lit(1 << 30)) / (1 << 30)
    sample = usable.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < most)  # one row for each language

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                vector = bundle(*sequences(text))
                norm = np.linalg.norm(vector)
                if norm:
                    sums[lang] = sums.get(lang, 0) + vector / norm
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
            ["lang", "profile"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": rows["lang"][:1], "profile": [np.sum(rows["profile"].to_list(), axis=0)]})

    # Few partitions of a bounded sample, so that few profiles meet for each language.
    summed = sample.select("text", "lang").repartition(64).mapInArrow(profiles, "lang string, profile array<double>") \
        .groupBy("lang").applyInPandas(total, "lang string, profile array<double>").orderBy("lang").collect()
    if not summed:
        return [], np.zeros((0, SIZE), np.float32)
    units = np.array([r["profile"] for r in summed])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    if len(units) > 1:
        units -= units.mean(axis=0)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
    return [r["lang"] for r in summed], units.astype(np.float32)


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine with that language's prototype (0 where it is negative)."""

    def judge(text: str | None) -> tuple[str, float]:
        found, counts = sequences(text or "")
        if not len(found) or not languages:
            return UNKNOWN, 0.0
        vector = bundle(found, counts)
        near = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-30)
        best = int(np.argmax(near))
        return languages[best], min(max(float(near[best]), 0.0), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lang, score = zip(*map(judge, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """A quarter of all documents, by a checksum of the id; these never teach."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, *learn(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
