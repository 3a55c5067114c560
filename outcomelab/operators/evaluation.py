"""Quality of binary predictions: confusion counts, accuracy, calibration and AUC.

All measures are aggregates.  The exact AUC ranks distinct scores with a
range-partitioned sort, so no task ever holds more than one range of scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outcomelab.session import materialize


def confusion(df: DataFrame, actual: str, predicted: str, classes: Sequence[str]) -> DataFrame:
    """``(actual, predicted, n)`` for every pair of classes, zeros included, from one aggregate."""
    aggs = []
    cells = []
    for a in classes:
        for p in classes:
            name = f"n_{len(cells)}"
            aggs.append(F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(name))
            cells.append(F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def accuracy(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    return df.agg(F.count("*").alias("n"),
                  F.try_divide(F.count_if(F.col(actual) == F.col(predicted)).cast("double"), F.count("*")).alias("accuracy"))


def threshold_sweep(df: DataFrame, p: str, is_positive: Column, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts at each threshold (positive when p > t), from one aggregate."""
    aggs, cells = [], []
    for i, t in enumerate(thresholds):
        pred = F.col(p) > F.lit(t)
        aggs += [F.count_if(pred & is_positive).alias(f"tp{i}"), F.count_if(pred & ~is_positive).alias(f"fp{i}"),
                 F.count_if(~pred & ~is_positive).alias(f"tn{i}"), F.count_if(~pred & is_positive).alias(f"fn{i}")]
        cells.append(F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                              F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def calibration(df: DataFrame, p: str, is_positive: Column, bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count("*").alias("n"), F.avg(p).alias("mean_p"), F.avg(is_positive.cast("double")).alias("observed_rate"))


def auc(df: DataFrame, groups: Sequence[str], score: str, is_positive: Column) -> DataFrame:
    """Exact area under the ROC curve per group (ties count half).

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives * negatives).  Rows are first reduced to one
    row per distinct score; these are range-partitioned by score, negatives
    below each score are a running sum inside each range plus the total of
    the lower ranges (one row per range, broadcast back).
    """
    g = list(groups)
    pos = is_positive.cast("int")
    per_score = df.groupBy(*g, score).agg(F.sum(pos).alias("pos"), F.sum(F.lit(1) - pos).alias("neg"))
    # the score table is read twice below (ranks and range totals); writing it
    # keeps the upstream plan from being planned and run twice.  Rows without
    # a score form one group, dropped when the written table is read.
    written = materialize(per_score, "scores")
    per_score = written.where(F.col(score).isNotNull())
    ranged = per_score.repartitionByRange(*g, score).withColumn("_part", F.spark_partition_id())
    # written, because a second run of the range shuffle may draw other limits
    ranged = materialize(ranged, "score-ranges")
    w_in = Window.partitionBy(*g, "_part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_below", F.coalesce(F.sum("neg").over(w_in), F.lit(0)))
    part_tot = ranged.groupBy(*g, "_part").agg(F.sum("neg").alias("_tot"))
    w_parts = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.withColumn("_off", F.coalesce(F.sum("_tot").over(w_parts), F.lit(0))).drop("_tot")
    # one row per group and range partition: bounded by the shuffle partition count
    joined = ranged.join(F.broadcast(offsets), [*g, "_part"])
    contrib = F.col("pos") * (F.col("_off") + F.col("_below")) + F.lit(0.5) * F.col("pos") * F.col("neg")
    out = joined.groupBy(*g).agg(F.sum(contrib).alias("_u"), F.sum("pos").alias("n_positive"),
                                 F.sum("neg").alias("n_negative"))
    # groups whose rows all lack a score still get a row (nothing scored, no AUC)
    groups = written.select(*g).distinct()
    out = groups.join(out, g, "left").fillna(0, ["n_positive", "n_negative"])
    return out.select(*g, (F.col("n_positive") + F.col("n_negative")).cast("bigint").alias("n_scored"),
                      F.col("n_positive").cast("bigint").alias("n_positive"),
                      F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
                             F.col("_u") / (F.col("n_positive") * F.col("n_negative"))).alias("auc"))
