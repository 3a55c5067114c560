"""Near-duplicate vectors by a pivot-permutation index.

A bounded sample of the vectors serves as reference points (pivots), without those that
resemble another one: a large group of near copies would else hold many pivots, and noise
would decide which of them are nearest to each of its members.  Each vector is
described by its nearest pivots and enters the inverted list of each of them.  Two
vectors meet in a list they share, their shared pivots are counted, and a pair with
enough of them is verified by its cosine in double precision.  A pair that meets in
several lists is taken in the first one only, so links can be counted where they are
found.  Long lists are split into blocks that are compared two at a time.

Equal vectors are one entry of the index that counts as often as it occurs, so a
group of copies costs no more than one vector.

Defined cases: vectors are compared within one label and one dimension; a vector
without an id or a label, or with null, non-finite or only zero components, has no
links and is its own component; repeated rows of one id are one vector; an empty
table gives an empty result.  Only the named columns are read, so others never clash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.llm.graph import components, spanning_links
from outcomelab.session import materialize, read_table

COSINE = 0.93
#: Pivots that describe a vector, and how many of them a pair must share to be verified.
NEAREST, SHARED = 12, 2
#: Pivots are a sample of 4 * sqrt(number of vectors), within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 8192
#: Pivots have cosines below this, or below that of a link where it is less.  It leaves room for groups
#: in which only some pairs are close enough for a link.
APART = 0.85
BLOCK = 1024

USABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))
    AND exists(embedding, x -> x != 0)"""


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(vectors: np.ndarray, below: float) -> np.ndarray:
    """The vectors whose cosine with every earlier one that stays is below the bound."""
    units, kept = _unit(vectors), np.zeros(0, int)
    for at in range(0, len(units), 256):
        own = np.arange(at, min(at + 256, len(units)))
        own = own[(units[own] @ units[kept].T < below).all(axis=1)]
        near, stays = units[own] @ units[own].T >= below, np.zeros(len(own), bool)
        for i in range(len(own)):
            stays[i] = not (near[i] & stays).any()
        kept = np.concatenate((kept, own[stays]))
    return vectors[kept]


def _pivots(classes: DataFrame, least: float) -> np.ndarray:
    """Of the vectors that come first by hash, those that are apart, one row each; shorter ones are filled with zeros."""
    count = min(MOST_PIVOTS, max(FEWEST_PIVOTS, math.ceil(4 * math.sqrt(classes.count()))))
    rows = classes.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(count).collect()
    size = max((len(r[0]) for r in rows), default=1)
    return _apart(np.array([list(r[0]) + [0.0] * (size - len(r[0])) for r in rows]).reshape(len(rows), size), min(least, APART))


def _describe(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each class with its nearest pivots, in order."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            points = pivots[:, :size]
            points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
            for at in range(0, len(rows), 2048):
                own = rows[at:at + 2048]
                given = _unit(np.stack(vectors.iloc[own].to_numpy()).astype(float))
                near = -given[:, :points.shape[1]] @ points.T
                for row, order in zip(own, np.argsort(near, axis=1, kind="stable")[:, :NEAREST]):
                    out[row] = order
        return pd.Series(out)

    return classes.withColumn("pivots", nearest("embedding"))


def _compare(least: float):
    """Links within a block, or between two, that are due in this list: counts per vector and spanning links."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, one, two = key[2], key[3], key[4]
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        units = _unit(np.stack(rows["embedding"].to_numpy()).astype(float))
        near = np.stack(rows["pivots"].to_numpy())
        every, at = np.unique(near, return_inverse=True)
        member = np.zeros((len(rows), len(every)), np.float32)
        member[np.arange(len(rows))[:, None], at.reshape(near.shape)] = 1
        earlier = member[:, every < pivot]
        block = rows["block"].to_numpy()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        due = (member[left] @ member[right].T >= min(SHARED, near.shape[1])) & (earlier[left] @ earlier[right].T == 0)
        due &= units[left] @ units[right].T >= least
        if one == two:
            due &= ~np.eye(len(left), dtype=bool)
            counts = pd.DataFrame({"a": ids[left], "n": due @ copies[right]})
        else:
            counts = pd.DataFrame({"a": np.concatenate((ids[left], ids[right])),
                                   "n": np.concatenate((due @ copies[right], due.T @ copies[left]))})
        a, b = np.nonzero(due)
        node, first = spanning_links(ids[left][a], ids[right][b])
        return pd.concat([counts[counts["n"] > 0].assign(b=pd.NA), pd.DataFrame({"a": node, "n": 0, "b": first})]
                         ).astype({"b": "Int64"})[["a", "b", "n"]]

    return run


def find_links(classes: DataFrame, least: float = COSINE) -> DataFrame:
    """For classes (``id, label, embedding, copies``): rows ``a, n`` to be summed per class, and links ``a, b``."""
    described = _describe(classes, _pivots(classes, least)).withColumn("size", F.size("embedding"))
    listed = materialize(described.withColumn("pivot", F.explode("pivots")), "pivot-lists")
    lengths = materialize(listed.groupBy("label", "size", "pivot").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "list-lengths")
    split = listed.join(lengths, ["label", "size", "pivot"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    pairs = split.withColumn("other", other).withColumns({
        "one": F.least("block", "other"), "two": F.greatest("block", "other")})
    return pairs.select("label", "size", "pivot", "one", "two", "block", "id", "copies", "pivots", "embedding").groupBy(
        "label", "size", "pivot", "one", "two").applyInPandas(_compare(least), "a long, b long, n long")


def near_duplicates(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` (first of its component) for every row."""
    rows = vectors.select("vec_id", "label", "embedding")
    usable = rows.where(USABLE)
    classes = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").cast("long").alias("id"), F.count_distinct("vec_id").alias("copies")), "vector-classes")
    found = materialize(find_links(classes, least), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "id")
    # Written, so that the join shuffles both sides and can split a vector with very many copies.
    judged = materialize(classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-groups")
    linked = usable.join(judged, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(f"NOT coalesce({USABLE}, false)").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
