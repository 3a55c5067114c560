"""How certain the weights of a fitted logistic model are.

The variance of the weights is the inverse of the negative Hessian of the log-likelihood,
``X' diag(p (1 - p)) X``.  Tasks sum their part of this matrix, whose size depends on the
number of answers and not on that of the records; only the sum reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outcomelab.operators.profiling import level_counts
from outcomelab.operators.training import FittedModel
from outcomelab.spec import SurveySpec

#: Standard errors on each side of a 95 % confidence interval.
NORMAL_95 = 1.96


def information(df: DataFrame, fitted: FittedModel) -> np.ndarray:
    """The negative Hessian at the fitted weights; the intercept comes first."""
    weights = np.array([fitted.model.intercept, *fitted.model.coefficients.toArray()])
    size = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack((np.ones(batch.num_rows), batch.column(0).flatten().to_numpy().reshape(batch.num_rows, size - 1)))
            p = 1 / (1 + np.exp(-(x @ weights)))
            total += x.T @ (x * (p * (1 - p))[:, None])
        row, column = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "value"])

    sums = df.select(fitted.encoding.features().alias("x")).mapInArrow(run, "i long, j long, value double") \
        .groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    out = np.zeros((size, size))
    for r in sums:
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["value"]
    return out


def standard_errors(df: DataFrame, fitted: FittedModel) -> np.ndarray:
    """One for each coefficient; NaN for numeric answers that are constant, since the intercept stands for them."""
    enc = fitted.encoding
    varies = np.array([True, *(kind == "level" or enc.maximum[f] > enc.minimum[f] for kind, f, _ in enc.slot_names())])
    matrix = information(df, fitted)[np.ix_(varies, varies)]
    out = np.full(len(varies), np.nan)
    # Weights without a finite maximum make the matrix singular; the others keep their errors.
    out[varies] = np.sqrt(np.maximum(np.diag(np.linalg.pinv(matrix, hermitian=True)), 0))
    return out[1:]


def odds_ratios(df: DataFrame, fitted: FittedModel, spec: SurveySpec) -> DataFrame:
    """``feature, category, n, odds_ratio, ci_low, ci_high`` for the records that the model was fitted on.

    Numeric answers give the ratio for one more unit of their own, levels the ratio against the
    baseline level.  Where a level or its baseline has one outcome only there is no estimate.
    """
    enc, spark = fitted.encoding, df.sparkSession
    counts = {(r["feature"], r["category"]): r for r in level_counts(df, enc.categorical, spec).collect()}
    both = {k: r["n_positive"] > 0 and r["n_negative"] > 0 for k, r in counts.items()}
    total = df.count()
    rows: list[tuple] = [(f, enc.levels[f][-1], counts[f, enc.levels[f][-1]]["n"], 1.0, 1.0, 1.0) for f in enc.categorical]
    estimates = zip(enc.slot_names(), fitted.model.coefficients.toArray(), standard_errors(df, fitted))
    for (kind, feature, category), weight, error in estimates:
        if kind == "numeric":
            unit = enc.maximum[feature] - enc.minimum[feature]
            n, known = total, unit > 0
        else:
            unit = 1.0
            n, known = counts[feature, category]["n"], both[feature, category] and both[feature, enc.levels[feature][-1]]
        values = (None, None, None)
        if known:
            with np.errstate(over="ignore"):
                values = tuple(float(np.exp((weight + side * NORMAL_95 * error) / unit)) for side in (0, -1, 1))
        rows.append((feature, category, n, *values))
    return spark.createDataFrame(rows, "feature string, category string, n bigint, odds_ratio double, ci_low double, ci_high double")
