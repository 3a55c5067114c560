"""Documents with nearly the same word n-grams, by a blocked sparse matrix product.

Documents and n-grams form a sparse incidence matrix; its product with itself counts
what two documents share.  Only entries that can reach the required Jaccard similarity
are computed:

* Documents with equal n-gram sets are one row of the matrix.
* Each document's n-grams are dealt by hash into more parts than two similar documents can
  differ in, so these share a whole part.  Only parts enter the product.  Documents that have
  single n-grams in common by chance don't meet, however many documents there are.
* Documents that share a part are compared in full.
* Parts that are crowded belong to large groups of near copies.  The documents
  that meet in them are compared in blocks, as dense products, and each pair of blocks
  reports a spanning set of links instead of all pairs.

Defined cases: a document with fewer words than ``n`` has its whole word sequence as
its only n-gram; one without words or text has none and no links; a row without an id
is not compared and has no component; rows of one id are versions of one document; an
empty table gives an empty result.  Only the named columns are read, so others never
clash.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.llm.graph import components, spanning_links
from outcomelab.llm.word_hash import join_names, words_of
from outcomelab.session import materialize, read_table, scratch

#: N-grams noted as frequent.  They only set which parts are used, so this bound affects speed, not results.
FREQUENT = 1 << 16
#: Documents that may meet in a part before it counts as crowded, and documents in a block.
CROWDED, BLOCK = 64, 512
_ROWS = 256


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram names of each text."""
    words = words_of(texts, lower=True)
    windows, sets = words.windows(n), []
    for begin, end in zip(words.bounds, words.bounds[1:]):
        if end - begin >= n:
            sets.append(np.unique(windows[begin:end - n + 1]))
        elif end > begin:
            name = np.full(1, end - begin, np.uint64)
            for word in words.names[begin:end]:
                name = join_names(name, np.array([word]))
            sets.append(name)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _profile(docs: DataFrame, n: int) -> DataFrame:
    """Rows of documents (``id, size, x, y``: set size and two sums that name the set) and of frequent n-grams (``gram, count``).

    A task counts the n-grams of its texts in groups of rows and reports those seen more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            many = counts > 3
            none = pa.nulls(int(many.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, none, none, pa.array(grams[many].view(np.int64)), pa.array(counts[many])],
                ["id", "size", "x", "y", "gram", "count"])

        for part in _parts(batches):
            sets = _sets(part.column(1), n)
            with np.errstate(over="ignore"):
                x = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                y = np.array([(s * (s >> np.uint64(7))).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(x), pa.array(y), none, none],
                ["id", "size", "x", "y", "gram", "count"])
            held += sets
            if sum(map(len, held)) > 4_000_000:
                yield counted()
        if held:
            yield counted()

    return docs.mapInArrow(run, "id long, size long, x long, y long, gram long, count long")


def _among(names: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which names are among the chosen ones, which are sorted."""
    if not len(chosen):
        return np.zeros(len(names), bool)
    return chosen[np.minimum(np.searchsorted(chosen, names), len(chosen) - 1)] == names


def _most_different(one: int, two: int, percent: int) -> int:
    """How many n-grams two similar sets of these sizes have at most that the other lacks, both counted."""
    return one + two - 2 * -(-percent * (one + two) // (100 + percent))


def _size_classes(percent: int, size: int) -> list[int]:
    """Where classes of set sizes begin, up to the second class above ``size``; a set's partners lie in its own class or next to it."""
    starts = [1, 2, 3]
    while starts[-3] <= size:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // percent + 1))
    return starts


def _part_names(s: np.ndarray, often: np.ndarray, starts: list[int], percent: int) -> np.ndarray:
    """Names of parts of a set, at least one of which every similar set shares.

    N-grams are dealt into parts by their hash.  Each one that only one of two sets has spoils
    one part, so with more parts than that, some are equal.  The parts with the fewest rare
    n-grams are left out, as many as may be without losing the last equal one.
    """
    size, names = len(s), []
    if not size:
        return np.zeros(0, np.int64)
    own = bisect_right(starts, size) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(s, dtype=np.uint64)))
    rare = np.concatenate(([0], np.cumsum(~often)))
    for kind in (own, own + 1):
        largest = min(starts[kind + 1] - 1, 100 * size // percent)
        if largest < starts[kind]:
            continue
        top = starts[kind + 1] - 1
        parts = (_most_different(top, top, percent) + 2) * 5 // 4 + 12
        edges = np.searchsorted((s >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        weight = rare[edges[1:]] - rare[edges[:-1]]
        spoilt = max(_most_different(size, other, percent) for other in (largest, largest - 1) if other)
        chosen = np.argsort(-weight, kind="stable")[:spoilt + 1]
        with np.errstate(over="ignore"):
            content = sums[edges[chosen + 1]] - sums[edges[chosen]]
        names.append(join_names(content, (chosen + (kind << 32)).astype(np.uint64)))
    return np.concatenate(names).view(np.int64)


def _entries(docs: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, parts``: the names of the parts by which each document meets similar ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = _sets(part.column(1), n)
            starts = _size_classes(percent, max(map(len, sets), default=0))
            known = _among(np.concatenate(sets), frequent) if sets else np.zeros(0, bool)
            often = np.split(known, np.cumsum([len(s) for s in sets])[:-1])
            names = [_part_names(s, o, starts, percent) for s, o in zip(sets, often)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.list_(pa.int64()))], ["id", "parts"])

    return docs.mapInArrow(run, "id long, parts array<long>")


def _compressed(docs: DataFrame) -> DataFrame:
    """``id, length, packed``: texts as they travel.  They take about a third of the room of their n-gram names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            raw = [t or b"" for t in part.column(1).cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, raw), pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in raw], pa.binary())],
                ["id", "length", "packed"])

    return docs.mapInArrow(run, "id long, length long, packed binary")


def _unpacked_sets(packed: list[bytes], lengths: list[int], n: int) -> list[np.ndarray]:
    texts = [pa.decompress(t, size, "zstd", asbytes=True) for t, size in zip(packed, lengths)]
    return _sets(pa.array(texts, pa.large_binary()), n)


def _similar(pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose texts (``length_a, packed_a, length_b, packed_b``) are similar, by their whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            columns = part.to_pydict()
            texts = {(i, t): size for side in "ab" for i, t, size in zip(
                columns[side], columns["packed_" + side], columns["length_" + side])}
            sets = dict(zip(texts, _unpacked_sets([t for _, t in texts], list(texts.values()), n)))
            keep = []
            for a, x, b, y in zip(columns["a"], columns["packed_a"], columns["b"], columns["packed_b"]):
                one, two = sets[a, x], sets[b, y]
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _product(n: int, percent: int):
    """Links between two blocks of documents, from dense products over slices of their shared n-grams."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, one, two = key
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        sets = _unpacked_sets(rows["packed"].to_list(), rows["length"].to_list(), n)
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(rows)), sizes)
        _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[gram] > 1
        row, gram = row[shared], (np.cumsum(counts > 1) - 1)[gram[shared]]
        order = np.argsort(gram, kind="stable")
        row, gram = row[order], gram[order]
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        overlap = np.zeros((len(left), len(right)), np.float64)
        for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
            own = slice(*np.searchsorted(gram, [at, at + 4096]))
            part = np.zeros((len(rows), 4096), np.float32)
            part[row[own], gram[own] - at] = 1
            overlap += part[left] @ part[right].T
        union = sizes[left][:, None] + sizes[right] - overlap
        a, b = np.nonzero(100 * overlap >= percent * union)
        node, first = spanning_links(ids[left][a], ids[right][b])
        return pd.DataFrame({"a": node, "b": first})

    return run


def find_links(docs: DataFrame, others: DataFrame, frequent: np.ndarray, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents but ``others``, whose sets another document has."""
    entries = _entries(docs, n, percent, frequent).join(others, "id", "left_anti").select("id", F.explode("parts").alias("part"))
    shared = materialize(entries.withColumn("met", F.count("*").over(Window.partitionBy("part"))).where("met > 1"), "shared-parts")

    few = shared.where(F.col("met") <= CROWDED)
    pairs = few.select("part", F.col("id").alias("a")).join(few.select("part", F.col("id").alias("b")), "part").where("a < b")
    counted = materialize(pairs.select("a", "b").distinct(), "candidate-pairs")

    crowd = shared.where(F.col("met") > CROWDED)
    hubs = materialize(crowd.groupBy("part").agg(F.min("id").alias("b")), "hubs")
    crowds = components(crowd.select("part", F.col("id").alias("a")).join(hubs, "part").select("a", "b"))
    crowds = materialize(crowds.unionByName(crowds.select(F.col("component").alias("node"), "component").distinct()), "crowds")

    wanted = materialize(counted.select(F.col("a").alias("id")).union(counted.select("b")).union(crowds.select("node"))
                         .distinct(), "compared")  # written, so that Spark knows its size before it moves any text
    texts = materialize(_compressed(docs).join(wanted, "id", "left_semi"), "compared-texts")
    sides = [texts.select(F.col("id").alias(s), F.col("length").alias(f"length_{s}"), F.col("packed").alias(f"packed_{s}"))
             for s in "ab"]
    similar = _similar(counted.join(sides[0], "a").join(sides[1], "b"), n, percent)

    blocks = materialize(crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    placed = crowds.join(blocks, "component").select(
        F.col("node").alias("id"), "component", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    blocked = placed.join(texts, "id").select(
        "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "length", "packed")
    return similar.unionByName(
        blocked.groupBy("component", "one", "two").applyInPandas(_product(n, percent), "a long, b long"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) for every row.

    Two documents link when their n-gram sets share ``percent`` of their union or more.
    """
    with scratch() as keep:
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        profile = materialize(_profile(texts, n), "ngram-profile")
        rows = profile.where("size IS NOT NULL").select("id", "size", "x", "y")
        often = profile.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("count").alias("count")).where("count >= 16")
        frequent = np.sort(np.array([r[0] for r in often.orderBy(F.desc("count"), "gram").limit(FREQUENT).select("gram").collect()],
                                    np.int64).view(np.uint64))
        classes = materialize(rows.where("id IS NOT NULL AND size > 0").groupBy("size", "x", "y").agg(F.min("id").alias("id")),
                              "ngram-classes")
        others = materialize(rows.where("id IS NOT NULL").select("id").distinct().join(classes, "id", "left_anti"), "other-members")
        links = find_links(texts.where("id IS NOT NULL"), others, frequent, n, percent)
        # Versions of one document belong together, and so do their classes.
        versions = rows.where("id IS NOT NULL AND size > 0").join(classes.withColumnRenamed("id", "b"), ["size", "x", "y"]).select(
            F.col("id").alias("a"), "b")
        groups = components(links.unionByName(versions))
        return keep(rows.join(groups, rows["id"] == groups["node"], "left").select(
            F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")),
            "document-groups")


def keep_first(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Rows without an id stay; of rows that repeat an id and its text, one stays.  Different
    texts under one id are documents of their own.
    """
    marked = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("print"))
    repeated = materialize(marked.where("id IS NOT NULL").groupBy("id").agg(
        F.count("*").alias("n"), (F.min("print") != F.max("print")).alias("differ")).where("n > 1").drop("n"), "repeated-ids")
    keyed = marked.join(repeated, "id", "left").select(
        "document", "id", F.when(F.col("differ"), F.xxhash64("id", "print")).otherwise(F.col("id")).alias("key"),
        F.col("differ").isNotNull().alias("again"))
    groups = similar_documents(keyed.select(F.col("key").alias("doc_id"), "document.text"), n, percent)
    ids = keyed.where("key != id").select("key", "id").distinct()
    members = materialize(groups.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("key"), "component_id").join(
        ids, "key", "left").select("key", "component_id", F.coalesce("id", "key").alias("id")), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    dropped = materialize(members.select("key").join(first, "key", "left_anti").distinct(), "dropped")
    left = keyed.join(dropped, "key", "left_anti")
    return left.where("NOT again").select("document.*").unionByName(
        left.where("again").dropDuplicates(["key"]).select("document.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), n=4, percent=85)
