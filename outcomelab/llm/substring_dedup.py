"""Removal of repeated word sequences, found by recompression.

Texts are compressed in rounds.  A round names runs of one symbol, then pairs of
neighbours; which symbols may stand left or right in a pair depends on their names
only.  Names are hashes of what they stand for, so all tasks agree on them, and equal
stretches of text get equal symbols except near their ends.

* High levels: symbols stop growing at ``size`` words or more.  Two neighbouring ones
  that also stand earlier in the corpus show a long repeat, and all of it is covered.
* First level, without runs: stretches of a few symbols (five for windows of 20 words), thinned out so that any ``size`` words hold
  one that is chosen in the same way wherever they stand.  Only windows whose own
  choice occurs twice can repeat.  The windows that choose one stretch are a group, and
  groups are compared first: where all words of a group also stand earlier, so do its windows.
  Single windows are named and compared only where groups around the same stretch differ,
  and only in the first of equal groups.

A text that a document with a smaller id has too is left out of all this: its windows all
stand earlier.

Together they find exactly the windows of ``size`` words that also start earlier (in a
document with a smaller id, or earlier in the same one).  Every word in such a window
is removed; windows are judged on the texts as given.

Defined cases: a null or short text keeps its words; rows that repeat an id and its text
are one document and get the same result; a null id sorts before all others; an empty
table gives an empty result.  Only the named columns are read, so others never clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm.word_hash import Words, join_names, scatter, words_of
from outcomelab.session import materialize, read_table, scratch

SIZE = 20
#: Groups of windows are compared in this many passes, so that only one part of them is shuffled at a time.
PASSES = 4
_ROWS = 256
_NO_ID = -(2 ** 63)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _round(names: np.ndarray, begins: np.ndarray, text: np.ndarray, closed: np.ndarray, level: int):
    """One round: names runs, then pairs, and returns the new names, first words and texts.  Closed symbols stay as they are."""
    same = (names[1:] == names[:-1]) & (text[1:] == text[:-1]) & ~closed[1:]
    heads = np.flatnonzero(np.concatenate(([True], ~same)))
    lengths = np.diff(np.append(heads, len(names)))
    runs = lengths > 1
    names, begins, text, closed = names[heads], begins[heads], text[heads], closed[heads]
    names = np.where(runs, join_names(names, lengths.astype(np.uint64)), names)
    return _pairs(names, begins, text, closed, level)


def _pairs(names: np.ndarray, begins: np.ndarray, text: np.ndarray, closed: np.ndarray, level: int):
    """Joins neighbours of which the first may stand left and the second right."""
    right = scatter(names ^ np.uint64(level)) >> np.uint64(63) == 1
    pair = np.flatnonzero(~right[:-1] & right[1:] & ~closed[:-1] & ~closed[1:] & (text[:-1] == text[1:]))
    names = names.copy()
    names[pair] = join_names(names[pair], names[pair + 1])
    kept = np.ones(len(names), bool)
    kept[pair + 1] = False
    return names[kept], begins[kept], text[kept]


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best of each ``width`` neighbours, for every place at which such a stretch begins."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def _stretches(names, begins, text, words: int, size: int):
    """Chosen stretches of first-level symbols: name, first word, and the first and last window that choose it.

    First-level symbols are single words or pairs, so of ``size`` words all but two at each end are
    parsed alike everywhere.  So a stretch that begins in the first ``reach`` words of these lies inside.
    """
    # Longer stretches are rarely shared by accident, shorter ones are needed less often.
    gram = max(1, (size - 4) // 3)
    reach = size - 4 - 2 * gram + 1
    count = len(names) - gram + 1
    if count < 1:
        return names[:0], begins[:0], begins[:0], begins[:0]
    grams = names[:count]
    for k in range(1, gram):
        grams = join_names(grams, names[k:k + count])
    inside = text[:count] == text[gram - 1:]
    grams, first = grams[inside], begins[:count][inside]
    spread = np.full(words + 2 * reach, np.iinfo(np.uint64).max, np.uint64)
    spread[first + reach] = grams
    least = _slide(spread, reach, np.minimum)
    chosen = _slide(least, reach, np.maximum)[first + 1] == grams
    grams, first = grams[chosen], first[chosen]
    # The window that begins 2 + k words before a stretch chooses among those that begin up to k words before it.
    begin, end = first.copy(), first - 2 - reach
    for k in range(reach):
        chooses = least[first + reach - k] == grams
        begin = np.where(chooses, first - 2 - k, begin)
        end = np.where(chooses, np.maximum(end, first - 2 - k), end)
    return grams, first, begin, end


def _groups(words: Words, names, place, begin, end, size: int):
    """Windows that choose one stretch: name of the stretch, first window, number, and a name for all their words."""
    text = np.searchsorted(words.bounds, place, "right") - 1
    begin, end = np.maximum(begin, words.bounds[text]), np.minimum(end, words.bounds[text + 1] - size)
    some = end >= begin
    names, place, begin, end = names[some], place[some], begin[some], end[some]
    windows = words.windows(size)
    # They are fewer than a window has words, so the first and the last hold every word.
    group = scatter((place - begin) * (4 * size) + end - begin)
    group = join_names(join_names(group, windows[begin]), windows[end])
    return names, begin, end - begin + 1, group


def _parse(words: Words, size: int):
    """Groups of windows by first-level stretches, and pairs of high-level symbols: name, begin and size."""
    names, count = words.names, len(words.names)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    begins, closed = np.arange(count), np.zeros(count, bool)
    level = 0
    low = _groups(words, *_stretches(*_pairs(names, begins, text, closed, level), count, size), size) if count else None
    while count:
        before = len(names)
        names, begins, text = _round(names, begins, text, closed, level)
        ends = np.append(begins[1:], count)
        closed = ends - begins >= size
        level += 1
        if len(names) == before and level > 8 or level > 40:
            break
    if not count:
        none = np.zeros(0, np.int64)
        return (none.astype(np.uint64), none, none, none.astype(np.uint64)), (none.astype(np.uint64), none, none)
    pair = np.flatnonzero(text[:-1] == text[1:])
    pair = pair[ends[pair + 1] - begins[pair] >= size]
    return low, (join_names(names[pair], names[pair + 1]), begins[pair], ends[pair + 1] - begins[pair])


def _lists(values: np.ndarray, firsts: np.ndarray, words: Words, kind: pa.DataType) -> pa.Array:
    """Values as one list per text, by the word that each begins at."""
    cuts = np.searchsorted(firsts, words.bounds)
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _symbols(texts: DataFrame, size: int) -> DataFrame:
    """Per document: ``low`` names with their groups of windows, ``high`` ones with their first word and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = words_of(part.column(2))
            columns = []
            for names, begins, sizes, *group in _parse(words, size):
                order = np.argsort(begins, kind="stable")
                names, begins, sizes, *group = (x[order] for x in (names, begins, sizes, *group))
                start = words.bounds[np.searchsorted(words.bounds, begins, "right") - 1]
                columns += [_lists(names.view(np.int64), begins, words, pa.int64()),
                            _lists(begins - start, begins, words, pa.int32()),
                            _lists(sizes, begins, words, pa.int32()),
                            *(_lists(g.view(np.int64), begins, words, pa.int64()) for g in group)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *columns],
                ["id", "print", "low", "low_at", "low_count", "low_group", "high", "high_at", "high_size"])

    return texts.mapInArrow(run, "id long, print long, low array<long>, low_at array<int>, low_count array<int>, "
                                 "low_group array<long>, high array<long>, high_at array<int>, high_size array<int>")


def _covered(count: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` places lie in one of the ranges."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.clip(begins, 0, count), 1)
    np.add.at(change, np.clip(ends, 0, count), -1)
    return np.cumsum(change)[:count] > 0


def _windows(found: DataFrame, size: int) -> DataFrame:
    """Windows of groups that need a closer look (``near``, ``counts``) outside known repeats (``at``, ``sizes``).

    Each has its document, its place and a name of two independent halves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words = words_of(_unpacked(part))
            names, row, place = words.windows(size), [], []
            other = replace(words, names=scatter(~words.names)).windows(size)
            near, counts, at, sizes = (part.column(c).to_pylist() for c in ("near", "counts", "at", "sizes"))
            for i, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:])):
                count = end - begin - size + 1
                if count < 1 or not near[i]:
                    continue
                shared = np.array(near[i])
                starts = _covered(count, shared, shared + np.array(counts[i]))
                if at[i]:
                    long = np.array(at[i])
                    starts &= ~_covered_starts(count, long, long + np.array(sizes[i]), size)
                place.append(np.flatnonzero(starts))
                row.append(np.full(len(place[-1]), i))
            if row:
                row, place = np.concatenate(row), np.concatenate(place)
                word = words.bounds[row] + place
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), part.column("print").take(pa.array(row)), pa.array(place, pa.int32()),
                     pa.array(names[word].view(np.int64)), pa.array(other[word].view(np.int64))],
                    ["id", "print", "at", "name", "other"])

    return found.mapInArrow(run, "id long, print long, at int, name long, other long")


def _covered_starts(count: int, begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows that lie in one of the ranges as a whole."""
    return _covered(count, begins, ends - size + 1)


def _later(rows: DataFrame, *name: str) -> DataFrame:
    """The rows (``id, print, at`` and a name) whose name also stands earlier."""
    place = F.struct("id", "print", "at")
    # Written, so that the join shuffles both sides and can split a name that very many documents share.
    first = materialize(rows.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select(*name, "first"), "first-places")
    return rows.join(first, list(name)).where(place > F.col("first")).drop(*name, "first")


def _compared_groups(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of windows (``id, print, at, count``) that also stand earlier as a whole, and those to compare window by window.

    The latter are the first of equal groups, where other groups are around the same stretch.
    """
    later, unsure = [], []
    for part in range(PASSES):
        with scratch() as keep:
            own = groups.where(F.pmod("name", F.lit(PASSES)) == part)
            twice = materialize(own.groupBy("name").agg(
                F.count("*").alias("n"), (F.min("group") != F.max("group")).alias("differ")).where("n > 1").drop("n"), "shared-stretches")
            shared = materialize(own.join(twice, "name"), "shared-groups")
            place = F.struct("id", "print", "at", "count")
            first = materialize(shared.groupBy("name", "group", "differ").agg(
                F.min(place).alias("first"), F.count("*").alias("n")), "first-groups")
            again = first.where("n > 1").select("name", "group", "first")
            later.append(keep(shared.join(again, ["name", "group"]).where(place > F.col("first")).select(
                "id", "print", "at", "count"), "later-groups"))
            unsure.append(keep(first.where("differ").select("first.*"), "unsure-groups"))
    return reduce(DataFrame.unionByName, later), reduce(DataFrame.unionByName, unsure)


def _packed(texts: DataFrame) -> DataFrame:
    """The same rows with ``length`` and ``packed`` in place of ``text``: texts as they travel."""
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            raw = [t or b"" for t in part.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in others), pa.array(map(len, raw), pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in raw], pa.binary())], [*others, "length", "packed"])

    kinds = texts.select(*others).schema
    return texts.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds) + ", length long, packed binary")


def _unpacked(part: pa.RecordBatch) -> pa.Array:
    return pa.array([pa.decompress(t, size, "zstd", asbytes=True) for t, size in zip(
        part.column("packed").to_pylist(), part.column("length").to_pylist())], pa.large_binary())


def _without(joined: DataFrame, size: int) -> DataFrame:
    """Texts without the words in windows that begin at ``short`` and in the ranges ``at``, ``sizes``; copies keep nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts, counts, removed = [], [], []
            for text, copy, short, at, sizes in zip(_unpacked(part).to_pylist(), *(
                    part.column(c).to_pylist() for c in ("copy", "short", "at", "sizes"))):
                words = text.split()
                counts.append(len(words))
                if copy:
                    words = words if len(words) < size else []
                elif short or at:
                    begins = np.array((short or []) + (at or []))
                    sized = np.array([size] * len(short or []) + (sizes or []))
                    words = [words[i] for i in np.flatnonzero(~_covered(len(words), begins, begins + sized))]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def _marked(docs: DataFrame, keep: Callable[..., DataFrame]) -> DataFrame:
    """``doc_id, id, print, copy, text``: which texts a smaller id has too, and ``print`` to tell texts of one id apart.

    ``print`` is 0 where an id has one text only, so that it takes no room when rows travel.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(
        "doc_id", F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"), "text")
    keys = materialize(texts.select("id", "digest").distinct(), "text-digests")
    first = materialize(keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied")
    again = materialize(keys.groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1"), "repeated-ids")
    special = keep(keys.join(first, "digest", "left").join(again, "id", "left").select(
        "id", "digest", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("copy"),
        F.when(F.col("texts") > 1, F.xxhash64("digest")).otherwise(0).alias("print")).where("copy OR print != 0"), "copies")
    return texts.join(special, ["id", "digest"], "left").select(
        "doc_id", "id", F.coalesce("print", F.lit(0).cast("long")).alias("print"), F.coalesce("copy", F.lit(False)).alias("copy"), "text")


def _repeats(texts: DataFrame, size: int) -> DataFrame:
    """Per document (``id, print``): ``known`` ranges of words, and starts of ``short`` windows, that also stand earlier."""
    with scratch() as keep:
        symbols = materialize(_symbols(texts.select("id", "print", "text"), size), "symbols")
        high = symbols.select("id", "print", F.inline(F.arrays_zip("high_at", "high_size", "high"))).toDF(
            "id", "print", "at", "size", "name")
        long = materialize(_later(high, "name"), "long-repeats")
        low = symbols.select("id", "print", F.inline(F.arrays_zip("low_at", "low_count", "low", "low_group"))).toDF(
            "id", "print", "at", "count", "name", "group")
        later, unsure = _compared_groups(low)
        known = keep(later.select("id", "print", "at", (F.col("count") + (size - 1)).alias("size")).unionByName(long)
                     .groupBy("id", "print").agg(F.collect_set(F.struct("at", "size")).alias("known")), "known-repeats")
        near = keep(unsure.groupBy("id", "print").agg(F.collect_set(F.struct("at", "count")).alias("near")), "unsure-places")
    found = _packed(texts.select("id", "print", "text")).join(near, ["id", "print"]).join(known, ["id", "print"], "left").select(
        "id", "print", "length", "packed", F.col("near.at").alias("near"), F.col("near.count").alias("counts"),
        F.col("known.at").alias("at"), F.col("known.size").alias("sizes"))
    windows = _later(materialize(_windows(found, size), "windows"), "name", "other")
    return windows.groupBy("id", "print").agg(F.collect_set("at").alias("short")).join(known, ["id", "print"], "full")


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that stay, joined by single spaces."""
    with scratch() as keep:
        texts = _marked(docs, keep)
        gone = keep(_repeats(texts.where("NOT copy"), size), "repeats")
    return _without(_packed(texts).join(gone, ["id", "print"], "left").select(
        "doc_id", "copy", "length", "packed", "short", F.col("known.at").alias("at"), F.col("known.size").alias("sizes")), size)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document when repeated sequences of 20 words are removed."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
