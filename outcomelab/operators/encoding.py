"""Feature encoding: level indexes, one-hot blocks and min-max scaling.

Level orders and numeric ranges are aggregates (one row per level, one row of
minima and maxima); they are computed on the cluster, collected, and compiled
into literal expressions, so encoding a record is a projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def level_index(df: DataFrame, features: Sequence[str], weight: Column | None = None) -> DataFrame:
    """``(feature, category, n, level_index)``: index 0 for the most frequent level, ties by text.

    With ``weight`` the levels are ordered by weighted count (``n`` stays the row count).
    """
    w = weight if weight is not None else F.lit(1.0)
    long = df.select(w.alias("_w"), *features).unpivot(["_w"], list(features), "feature", "category")
    counts = long.where(F.col("category").isNotNull()).groupBy("feature", "category").agg(
        F.count("*").alias("n"), F.sum("_w").alias("_wn"))
    order = Window.partitionBy("feature").orderBy(F.desc("_wn"), F.asc("category"))
    return counts.select("feature", "category", "n", (F.row_number().over(order) - 1).cast("int").alias("level_index"))


@dataclass(frozen=True)
class Encoding:
    """Level order of each categorical predictor and the min/max of each numeric one."""
    levels: dict[str, list[str]]           # feature -> levels by index; the last is the baseline
    categorical: tuple[str, ...]           # predictors kept (two or more levels), in vector order
    numeric: tuple[str, ...]
    minimum: dict[str, float]
    maximum: dict[str, float]

    @staticmethod
    def fit(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
            weight: Column | None = None) -> "Encoding":
        levels: dict[str, list[str]] = {}
        # valid records hold levels of the data dictionary only
        ranked = level_index(df, categorical, weight).collect() if categorical else []
        for r in sorted(ranked, key=lambda r: (r.feature, r.level_index)):
            levels.setdefault(r.feature, []).append(r.category)
        kept = tuple(f for f in categorical if len(levels.get(f, [])) >= 2)
        mm = df.agg(*[F.min(c).alias(f"min_{c}") for c in numeric], *[F.max(c).alias(f"max_{c}") for c in numeric]).first()
        return Encoding(levels, kept, tuple(numeric),
                        {c: mm[f"min_{c}"] for c in numeric}, {c: mm[f"max_{c}"] for c in numeric})

    def index_of(self, feature: str, col: Column | None = None) -> Column:
        col = F.col(feature) if col is None else col
        pairs = []
        for i, level in enumerate(self.levels[feature]):
            pairs += [F.lit(level), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), col)

    def width(self, feature: str) -> int:
        return len(self.levels[feature]) - 1

    def slot(self, feature: str) -> Column:
        """The one-hot position of the row's level; null for the baseline (last) level."""
        i = self.index_of(feature)
        return F.when(i < F.lit(self.width(feature)), i)

    def scaled(self, c: str, col: Column | None = None) -> Column:
        col = F.col(c) if col is None else col
        lo, hi = self.minimum[c], self.maximum[c]
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.lit(0.5)
        return (col - F.lit(lo)) / F.lit(hi - lo)

    def seen(self) -> Column:
        """True when every kept categorical value was present when the encoding was fitted."""
        cond = F.lit(True)
        for f in self.categorical:
            cond = cond & F.col(f).isin(*self.levels[f])
        return cond

    def features(self) -> Column:
        """One-hot blocks of the kept predictors, then the scaled numerics, as ``array<double>``."""
        parts = []
        for f in self.categorical:
            i = self.index_of(f)
            parts += [F.when(i == F.lit(k), F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(self.width(f))]
        parts += [self.scaled(c).cast("double") for c in self.numeric]
        return F.array(*parts)

    def slot_names(self) -> list[tuple[str, str, str | None]]:
        """``(kind, feature, category)`` of each vector position."""
        out: list[tuple[str, str, str | None]] = []
        for f in self.categorical:
            out += [("level", f, level) for level in self.levels[f][:-1]]
        out += [("numeric", c, None) for c in self.numeric]
        return out


def one_hot(df: DataFrame, enc: Encoding, key: str) -> DataFrame:
    """``(key, feature, slot, width)`` per row and kept predictor."""
    cells = [F.struct(F.lit(f).alias("feature"), enc.slot(f).cast("int").alias("slot"),
                      F.lit(enc.width(f)).alias("width")) for f in enc.categorical]
    return df.select(key, F.inline(F.array(*cells)))
