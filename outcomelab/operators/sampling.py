"""Class rebalancing and reproducible splits.

Sampling and splitting draw a uniform number from a hash of
``purpose:seed:key``, so an assignment depends only on the seed and the key,
never on partitioning, row order or retries; every row of a key shares it.
Replication is a narrow ``explode(array_repeat(...))`` with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcomelab.spec import SurveySpec


def key_uniform(key: Column, purpose: str, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(purpose:seed:key)."""
    h = F.substring(F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), key.cast("string"))), 1, 8)
    return F.conv(h, 16, 10).cast("double") / F.lit(float(2 ** 32))


@dataclass(frozen=True)
class BalanceFactors:
    minority: str
    majority: str
    n_rows: int
    n_minority: int
    n_majority: int
    imbalance_ratio: float | None
    copies: int | None
    keep_fraction: float | None

    @staticmethod
    def from_counts(n_positive: int, n_negative: int, spec: SurveySpec) -> "BalanceFactors":
        n = n_positive + n_negative
        if n_positive <= n_negative:
            minority, majority, m = spec.positive, spec.negative, n_positive
        else:
            minority, majority, m = spec.negative, spec.positive, n_negative
        big = n - m
        if m == 0:
            return BalanceFactors(minority, majority, n, m, big, None, None, None)
        keep_div = math.floor(2 * big / n)
        return BalanceFactors(minority, majority, n, m, big, big / m, math.floor(n / (2 * m)),
                              1.0 / keep_div if keep_div else None)

    def require_both_classes(self) -> None:
        if self.n_minority == 0:
            raise ValueError(f"cannot rebalance: only the class {self.majority!r} is present ({self.n_rows} rows)")


def balance_factors(df: DataFrame, spec: SurveySpec) -> BalanceFactors:
    """Class counts (one aggregate) and the factors derived from them."""
    lab = F.col(spec.label)
    r = df.agg(F.count_if(lab == spec.positive).alias("p"), F.count_if(lab == spec.negative).alias("n")).first()
    return BalanceFactors.from_counts(int(r.p), int(r.n), spec)


def oversample(df: DataFrame, spec: SurveySpec, minority: str, copies: int) -> DataFrame:
    """Each row of the minority class ``copies`` times; nothing else."""
    rows = df.where(F.col(spec.label) == minority)
    rep = F.explode(F.array_repeat(F.lit(0), int(copies or 0))).alias("_copy")
    return rows.select("*", rep).drop("_copy")


def undersample(df: DataFrame, spec: SurveySpec, majority: str, keep_fraction: float, seed: int = 42) -> DataFrame:
    """Majority rows kept at most once, chosen by a hash of seed and key."""
    rows = df.where(F.col(spec.label) == majority)
    if keep_fraction >= 1.0:
        return rows
    return rows.where(key_uniform(F.col(spec.key), "sample", seed) < F.lit(keep_fraction))


def rebalance(df: DataFrame, spec: SurveySpec, factors: BalanceFactors, seed: int = 42) -> DataFrame:
    """Oversampled minority plus undersampled majority, duplicates kept."""
    factors.require_both_classes()
    return oversample(df, spec, factors.minority, factors.copies).unionByName(
        undersample(df, spec, factors.majority, factors.keep_fraction, seed))


def rebalance_weighted(df: DataFrame, spec: SurveySpec, factors: BalanceFactors, weight: str, seed: int = 42) -> DataFrame:
    """The rows of :func:`rebalance`, each once, with the number of its copies as ``weight``."""
    factors.require_both_classes()
    label = F.col(spec.label)
    kept = label == factors.majority
    if factors.keep_fraction < 1.0:
        kept &= key_uniform(F.col(spec.key), "sample", seed) < F.lit(factors.keep_fraction)
    return df.where((label == factors.minority) | kept).withColumn(
        weight, F.when(label == factors.minority, F.lit(float(factors.copies))).otherwise(F.lit(1.0)))


def split_flag(key: Column, seed: int = 42, train_weight: float = 0.7) -> Column:
    """``'train'`` or ``'test'`` from a hash of the seed and the key."""
    return F.when(key_uniform(key, "split", seed) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))


def rebalance_equalize(df: DataFrame, spec: SurveySpec, n_positive: int, n_negative: int, seed: int = 42) -> DataFrame:
    """Resample both classes to about half of the rows each.

    Each class gets the rate ``r = N / (2 * class count)``; a row is emitted
    ``floor(r)`` times, plus once more when its key hash falls below
    ``r - floor(r)``.  The table keeps about its size and the classes end up
    about even, which replication alone does not achieve.
    """
    n = n_positive + n_negative
    if n_positive == 0 or n_negative == 0:
        raise ValueError("cannot rebalance: one class is absent")
    rates = {spec.positive: n / (2 * n_positive), spec.negative: n / (2 * n_negative)}
    lab = F.col(spec.label)
    whole = F.when(lab == spec.positive, F.lit(math.floor(rates[spec.positive]))) \
        .when(lab == spec.negative, F.lit(math.floor(rates[spec.negative])))
    frac = F.when(lab == spec.positive, F.lit(rates[spec.positive] - math.floor(rates[spec.positive]))) \
        .when(lab == spec.negative, F.lit(rates[spec.negative] - math.floor(rates[spec.negative])))
    extra = (key_uniform(F.col(spec.key), "equalize", seed) < frac).cast("int")
    times = (whole + extra).cast("int")
    rows = df.where(lab.isin(spec.positive, spec.negative))
    return rows.select("*", F.explode(F.array_repeat(F.lit(0), times)).alias("_copy")).drop("_copy")
