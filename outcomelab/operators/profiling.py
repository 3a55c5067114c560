"""Profiles of survey records against a binary outcome.

Every statistic is an aggregate with a map-side partial step, so the shuffle
carries one row per group and input partition, never row-level data.  Wide
profiles unpivot the columns first (``stack``), in the same stage as the
partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outcomelab.operators.dictionary import Dictionary
from outcomelab.spec import SurveySpec

TOTAL = "Total"
GRID_POINTS = 200


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str], name: str = "feature",
            value: str = "category") -> DataFrame:
    """Long form ``(keep..., feature, value)`` of the given columns (same type)."""
    return df.unpivot(list(keep), list(columns), name, value)


def class_counts(df: DataFrame, spec: SurveySpec) -> DataFrame:
    lab = F.col(spec.label)
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(lab == spec.positive).alias("n_positive"),
        F.count_if(lab == spec.negative).alias("n_negative"),
    )


def level_counts(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """``(feature, category, n, n_positive, n_negative)`` for each level present."""
    long = unpivot(df.select(spec.label, *features), features, [spec.label])
    lab = F.col(spec.label)
    return long.groupBy("feature", "category").agg(
        F.count("*").alias("n"),
        F.count_if(lab == spec.positive).alias("n_positive"),
        F.count_if(lab == spec.negative).alias("n_negative"),
    )


def category_share(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """Frequency and percentage of each level; percentages of a feature sum to 100."""
    counts = level_counts(df, features, spec)
    total = F.sum("n").over(Window.partitionBy("feature"))
    return counts.select("feature", "category", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def relabel(df: DataFrame, d: Dictionary, column: str = "category", feature: str = "feature") -> DataFrame:
    """Replace long level names by their short display names, matched by (feature, value)."""
    pairs = []
    for f, m in d.short_labels.items():
        for level, short in m.items():
            pairs += [F.lit(f"{f}\u0000{level}"), F.lit(short)]
    if not pairs:
        return df
    short = F.try_element_at(F.create_map(*pairs), F.concat_ws("\u0000", F.col(feature), F.col(column)))
    return df.withColumn(column, F.coalesce(short, F.col(column)))


def positive_rate(n_positive: Column, n: Column) -> Column:
    return F.try_divide(n_positive.cast("double"), n)


def with_age(df: DataFrame, d: Dictionary, spec: SurveySpec) -> DataFrame:
    return df.withColumn(spec.age, d.age_of(F.col(spec.age_band)))


def ordinal_recode(df: DataFrame, d: Dictionary, spec: SurveySpec) -> DataFrame:
    """Every answer as a number: ordinal codes for levels, age midpoint, numbers unchanged."""
    cols = [F.col(spec.key)]
    for c in spec.value_columns:
        if c == spec.age_band:
            continue
        if c in spec.numeric:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(d.ordinal_of(c, F.col(c)).alias(c))
    cols.append(d.age_of(F.col(spec.age_band)).cast("double").alias(spec.age))
    return df.select(*cols)


# ----- numeric profiles ------------------------------------------------------------

def numeric_long(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """``(label, feature, v)`` with every feature cast to double."""
    sel = df.select(spec.label, *[F.col(f).cast("double").alias(f) for f in features])
    return unpivot(sel, features, [spec.label], "feature", "v")


def _cohort(spec: SurveySpec) -> Column:
    return F.when(F.grouping(spec.label) == 1, F.lit(TOTAL)).otherwise(F.col(spec.label))


def numeric_summary(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """n, mean, sample stddev, min and max per feature and cohort (each class and Total)."""
    long = numeric_long(df, features, spec)
    agg = long.groupingSets([["feature", spec.label], ["feature"]], "feature", spec.label).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.grouping(spec.label).alias("_g"))
    return agg.select(
        "feature",
        F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(spec.label)).alias("cohort"),
        "n", "mean", F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "max")


def value_counts(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """``(feature, cohort, v, c)``: how often each distinct value occurs, per class and in Total."""
    long = numeric_long(df, features, spec).where(F.col("v").isNotNull())
    agg = long.groupingSets([["feature", spec.label, "v"], ["feature", "v"]], "feature", spec.label, "v").agg(
        F.count("*").alias("c"), F.grouping(spec.label).alias("_g"))
    return agg.select(
        "feature", F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(spec.label)).alias("cohort"),
        "v", "c")


def kde_grid(counts: DataFrame) -> DataFrame:
    """Bandwidth and grid of each (feature, cohort) from its weighted value counts.

    Scott's rule ``h = s * n^(-1/5)`` with the sample standard deviation, and
    200 points from ``min - 3h`` to ``max + 3h``.  The variance is computed in
    two passes over the (small) count table for numerical stability.  Cohorts
    with fewer than two values or no spread get no grid.
    """
    first = counts.groupBy("feature", "cohort").agg(
        F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("mean"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    # one row per (feature, cohort): the number of features times the number of cohorts
    second = counts.join(F.broadcast(first.select("feature", "cohort", "mean")), ["feature", "cohort"]) \
        .groupBy("feature", "cohort").agg(F.sum(F.col("c") * (F.col("v") - F.col("mean")) ** 2).alias("m2"))
    g = first.join(second, ["feature", "cohort"])
    sd = F.sqrt(F.col("m2") / (F.col("n") - 1))
    h = sd * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return g.where((F.col("n") >= 2) & (F.col("m2") > 0)).select(
        "feature", "cohort", "n", "lo", "hi", h.alias("h"))


def kde_on_grid(points: DataFrame, grid: DataFrame) -> DataFrame:
    """Gaussian kernel sums of weighted points ``(feature, cohort, v, c)`` on each grid.

    The grid table holds one row per (feature, cohort) and is broadcast; each
    point then expands to the 200 grid positions and a partial aggregate sums
    the kernels per position.
    """
    # one row per (feature, cohort): bounded by the profile's features and cohorts
    joined = points.join(F.broadcast(grid), ["feature", "cohort"])
    i = F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("grid_index")
    expanded = joined.select("feature", "cohort", "v", "c", "n", "lo", "hi", "h", i)
    x = F.col("lo") - 3 * F.col("h") + F.col("grid_index") * (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (GRID_POINTS - 1)
    k = F.col("c") * F.exp(-F.pow((x - F.col("v")) / F.col("h"), 2) / 2)
    summed = expanded.withColumn("x", x).groupBy("feature", "cohort", "grid_index").agg(
        F.first("x").alias("x"), F.sum(k).alias("s"), F.first("n").alias("n"), F.first("h").alias("h"))
    density = F.col("s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return summed.select("feature", "cohort", F.col("grid_index").cast("int"), "x", density.alias("density"))


def density_by_cohort(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """Exact kernel density: every distinct value is one kernel weighted by its count.

    The count table appears three times in the plan (moments, spread,
    kernels); Spark reuses its shuffle, so the input is read once.
    """
    counts = value_counts(df, features, spec)
    return kde_on_grid(counts, kde_grid(counts))


# linear-binning resolution: bins per bandwidth
BINS_PER_BANDWIDTH = 256


def density_binned(df: DataFrame, features: Sequence[str], spec: SurveySpec) -> DataFrame:
    """Approximate kernel density for large inputs.

    Each value's weight is split linearly between the two nearest points of a
    lattice with spacing ``h / 256`` anchored at the cohort minimum.  Values are
    binned where they are read, so what is shuffled is bounded by the value range
    over the bandwidth, not by the number of rows or distinct values.  The grid
    comes from one exact aggregate.
    """
    long = numeric_long(df, features, spec).where(F.col("v").isNotNull())
    moments = long.groupingSets([["feature", spec.label], ["feature"]], "feature", spec.label).agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.grouping(spec.label).alias("_g"))
    grid = moments.where((F.col("n") >= 2) & (F.col("hi") > F.col("lo"))).select(
        "feature", F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(spec.label)).alias("cohort"), "n", "lo", "hi",
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    # one row per (feature, cohort)
    spacing = F.broadcast(grid.select("feature", "cohort", "lo", (F.col("h") / BINS_PER_BANDWIDTH).alias("step")))
    cohorts = F.explode(F.array(F.col(spec.label), F.lit(TOTAL))).alias("cohort")
    placed = long.select("feature", "v", cohorts).join(spacing, ["feature", "cohort"]).select(
        "feature", "cohort", ((F.col("v") - F.col("lo")) / F.col("step")).alias("b")).select(
        "feature", "cohort", F.floor("b").alias("j"), (F.col("b") - F.floor("b")).alias("part"))
    bins = placed.groupBy("feature", "cohort", "j").agg(F.sum(1 - F.col("part")).alias("lower"), F.sum("part").alias("upper"))
    ends = F.inline(F.array(F.struct(F.col("j").alias("j"), F.col("lower").alias("c")), F.struct((F.col("j") + 1).alias("j"), F.col("upper").alias("c"))))
    pooled = bins.select("feature", "cohort", ends).groupBy("feature", "cohort", "j").agg(F.sum("c").alias("c"))
    points = pooled.where(F.col("c") > 0).join(spacing, ["feature", "cohort"]).select(
        "feature", "cohort", (F.col("lo") + F.col("j") * F.col("step")).alias("v"), "c")
    return kde_on_grid(points, grid)


def correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over pairwise-complete rows.

    Each row's values become one array, and the row expands to one
    ``(pair, x_a, x_b)`` entry per unordered pair by indexing into it (the
    pair is a small integer, cheap to hash); entries with a null are
    dropped, and a partially aggregated ``groupBy`` of plain sums leaves one
    row per pair, from which the co-moments follow.  Each pair is computed
    once and emitted in both orders, so ``r(a, b) == r(b, a)`` exactly; a
    constant column gives null.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    index = {c: i + 1 for i, c in enumerate(cols)}
    # each row becomes one array of its values; pair k reads positions first[k] and second[k]
    first = F.array(*[F.lit(index[a]) for a, _ in pairs])
    second = F.array(*[F.lit(index[b]) for _, b in pairs])
    values = df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("_v"))
    k = F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("k")
    long = values.select("_v", k).select(
        "k", F.element_at("_v", F.element_at(first, F.col("k") + 1)).alias("xa"),
        F.element_at("_v", F.element_at(second, F.col("k") + 1)).alias("xb")) \
        .where(F.col("xa").isNotNull() & F.col("xb").isNotNull())
    sums = long.groupBy("k").agg(
        F.count("*").alias("n"), F.sum("xa").alias("sa"), F.sum("xb").alias("sb"),
        F.sum(F.col("xa") * F.col("xa")).alias("saa"), F.sum(F.col("xb") * F.col("xb")).alias("sbb"),
        F.sum(F.col("xa") * F.col("xb")).alias("sab"),
        ((F.max("xa") > F.min("xa")) & (F.max("xb") > F.min("xb"))).alias("varies"))
    m = sums.select("k", "varies", (F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")).alias("sxx"),
                    (F.col("sbb") - F.col("sb") * F.col("sb") / F.col("n")).alias("syy"),
                    (F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")).alias("sxy"))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    m = m.withColumn("ab", F.element_at(names, F.col("k") + 1))
    # exact constancy test (min == max) rather than a rounded variance
    ok = F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok & (F.col("ab.a") == F.col("ab.b")), F.lit(1.0)).when(
        ok, F.least(F.greatest(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")), F.lit(-1.0)), F.lit(1.0)))
    both = F.array(F.struct(F.col("ab.a").alias("feature_a"), F.col("ab.b").alias("feature_b")),
                   F.struct(F.col("ab.b").alias("feature_a"), F.col("ab.a").alias("feature_b")))
    return m.select(r.alias("r"), F.explode(F.array_distinct(both)).alias("p")).select(
        "p.feature_a", "p.feature_b", "r")


def approx_quantiles(df: DataFrame, features: Sequence[str], spec: SurveySpec, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per feature and cohort (Greenwald-Khanna sketches, rank error 1/accuracy)."""
    long = numeric_long(df, features, spec).where(F.col("v").isNotNull() & ~F.isnan("v"))
    agg = long.groupingSets([["feature", spec.label], ["feature"]], "feature", spec.label).agg(
        F.percentile_approx("v", list(probs), accuracy).alias("values"), F.grouping(spec.label).alias("_g"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        "feature", F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(spec.label)).alias("cohort"),
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))))
