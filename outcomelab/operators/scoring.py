"""Scoring with published logistic scorecards.

A scorecard is the set of rows of one model name and version: an intercept,
one row per numeric predictor (weight on the min-max scaled value) and one row
per known level of each categorical predictor.  :func:`pack_scorecards` turns
each scorecard into a single row of weights, and records are joined with the
row of the version that applies to them.  The table of these rows is written first, so
Spark knows its size: it broadcasts a small one, and shuffles both sides of the
join (splitting a model that most records name) when there are very many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outcomelab.session import materialize

_KEYS = ("model_name", "version")


def pack_scorecards(cards: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """One row per model and version: ``published_at`` and ``weights``.

    ``weights`` holds the intercept, a struct for each numeric predictor, a map from level to
    weight for each categorical one, and ``foreign``: rows of predictors that records don't have.
    Repeated scorecard rows count once.
    """
    rows = cards.groupBy(*_KEYS, "kind", "feature", "category").agg(
        F.max(F.struct("weight", "min_value", "value_range")).alias("term"), F.min("published_at").alias("published_at"))
    kind, feature = F.col("kind"), F.col("feature")
    level = F.when(F.col("category").isNotNull(), F.struct("category", "term.weight"))
    known = ((kind == "numeric") & feature.isin(*numeric)) | ((kind == "level") & feature.isin(*categorical)) | (kind == "intercept")
    packed = rows.groupBy(*_KEYS).agg(
        F.min("published_at").alias("published_at"),
        F.max(F.when(kind == "intercept", F.col("term.weight"))).alias("intercept"),
        F.count_if(~known).alias("foreign"),
        *[F.max(F.when((kind == "numeric") & (feature == c), F.col("term"))).alias(c) for c in numeric],
        *[F.map_from_entries(F.collect_list(F.when((kind == "level") & (feature == c), level))).alias(c) for c in categorical])
    return materialize(packed.select(*_KEYS, "published_at", F.struct(
        "intercept", "foreign", *numeric, *categorical).alias("weights")), "scorecards")


def terms_of(packed: DataFrame, as_of: bool = False) -> DataFrame:
    """``model_name, since, until, version, weights``: which version applies to a record, by its time.

    Without ``as_of`` a model's highest version applies at all times.  With it, the highest one
    published by then does, and none (a null version) before the first.
    """
    if not as_of:
        last = packed.groupBy("model_name").agg(F.max("version").alias("version"))
        terms = last.select("model_name", F.lit(None).cast("timestamp").alias("since"),
                            F.lit(None).cast("timestamp").alias("until"), "version")
    else:
        order = Window.partitionBy("model_name").orderBy("published_at", "version")
        begun = packed.select("model_name", F.col("published_at").alias("since"),
                              F.lead("published_at").over(order).alias("until"), F.max("version").over(order).alias("version"))
        before = packed.groupBy("model_name").agg(F.min("published_at").alias("until")).select(
            "model_name", F.lit(None).cast("timestamp").alias("since"), "until", F.lit(None).cast("int").alias("version"))
        terms = begun.unionByName(before)
    # written, since Spark takes an unwritten join for large and would send all records of one model to one task
    return materialize(terms.join(packed.drop("published_at"), list(_KEYS), "left").select(
        "model_name", "since", "until", "version", "weights"), "scorecard-terms")


def with_terms(df: DataFrame, terms: DataFrame, model: Column, at: Column | None = None) -> DataFrame:
    """Adds ``version``, ``weights`` and ``_known`` (whether the model exists) to every record."""
    found = terms.withColumnRenamed("model_name", "_model").withColumn("_known", F.lit(True))
    applies = model == F.col("_model")
    if at is not None:
        applies &= (F.col("since").isNull() | (at >= F.col("since"))) & (F.col("until").isNull() | (at < F.col("until")))
    joined = df.join(found, applies, "left").drop("_model", "since", "until")
    return joined.withColumn("_known", F.coalesce("_known", F.lit(False)))


def score(weights: Column, categorical: Sequence[str], numeric: Sequence[str],
          values: dict[str, Column] | None = None) -> Column:
    """Linear score of a record by its joined ``weights``; null for unknown levels, nulls and incomplete scorecards."""
    values = values or {}
    z = F.when(weights["foreign"] == 0, weights["intercept"])
    for c in numeric:
        x, term = values.get(c, F.col(c)), weights[c]
        # a column that was constant in training has 0.5 for its scaled value
        scaled = F.when(term["value_range"] == 0, F.when(x.isNotNull(), 0.5)).otherwise(
            (x - term["min_value"]) / F.nullif(term["value_range"], F.lit(0.0)))
        z = z + F.when(term.isNull(), 0.0).otherwise(term["weight"] * scaled)
    for c in categorical:
        z = z + F.when(F.size(weights[c]) == 0, 0.0).otherwise(F.try_element_at(weights[c], values.get(c, F.col(c))))
    return z


@dataclass
class Scorecard:
    """One scorecard as an expression over raw columns."""

    intercept: float = 0.0
    numeric: list[tuple[str, float, float, float]] = field(default_factory=list)  # feature, weight, min, range
    levels: dict[str, dict[str, float]] = field(default_factory=dict)

    def z(self) -> Column:
        """Linear score: intercept + numeric terms + level weights; null for unknown levels or nulls."""
        z = F.lit(float(self.intercept))
        for feat, w, lo, rng in self.numeric:
            x = F.col(feat)
            if rng == 0:
                # a column that was constant in training has 0.5 for its scaled value
                z = z + F.when(x.isNotNull(), F.lit(w * 0.5))
            else:
                z = z + F.lit(w) * (x - F.lit(lo)) / F.lit(rng)
        for feat, m in self.levels.items():
            pairs = [F.lit(x) for level, w in m.items() for x in (level, float(w))]
            z = z + F.try_element_at(F.create_map(*pairs), F.col(feat))
        return z


def latest_scorecard(cards: DataFrame, model: str) -> Scorecard:
    """The highest version of a model."""
    own = cards.where(F.col("model_name") == model)
    last = own.agg(F.max("version")).first()[0]
    card = Scorecard()
    for r in own.where(F.col("version") == last).dropDuplicates().collect():
        if r["kind"] == "intercept":
            card.intercept = r["weight"]
        elif r["kind"] == "numeric":
            card.numeric.append((r["feature"], r["weight"], r["min_value"], r["value_range"]))
        else:
            card.levels.setdefault(r["feature"], {})[r["category"]] = r["weight"]
    return card


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def predicted_class(p: Column, positive: str = "Yes", negative: str = "No", threshold: float = 0.5) -> Column:
    """Positive when p is above the threshold; exactly at the threshold is negative."""
    return F.when(p > F.lit(threshold), F.lit(positive)).when(p.isNotNull(), F.lit(negative))


def confidence(p: Column, predicted: Column, positive: str = "Yes") -> Column:
    return F.when(predicted == F.lit(positive), p).otherwise(F.lit(1.0) - p)
