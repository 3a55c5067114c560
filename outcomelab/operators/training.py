"""Unregularised logistic regression fitted with MLlib, published as a scorecard.

Features are the :class:`~outcomelab.operators.encoding.Encoding` vector
(one-hot blocks with the baseline level dropped, then min-max scaled
numerics).  The fitted coefficients are turned back into scorecard rows that
score raw records: one intercept, one weight per level (baselines weigh 0) and
one weight per numeric answer with its fitted minimum and range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcomelab.operators.encoding import Encoding
from outcomelab.operators.scoring import Scorecard
from outcomelab.spec import SurveySpec

SCORECARD_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("feature", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("weight", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()), T.StructField("value_range", T.DoubleType()),
])


@dataclass
class FittedModel:
    encoding: Encoding
    model: GeneralizedLinearRegressionModel
    rows: list[tuple]  # scorecard rows (kind, feature, category, weight, min_value, value_range)

    def scorecard(self) -> Scorecard:
        card = Scorecard()
        for kind, feature, category, weight, lo, rng in self.rows:
            if kind == "intercept":
                card.intercept = weight
            elif kind == "numeric":
                card.numeric.append((feature, weight, lo, rng))
            else:
                card.levels.setdefault(feature, {})[category] = weight
        return card

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, SCORECARD_SCHEMA)


def fit_logistic(df: DataFrame, enc: Encoding, spec: SurveySpec, weight: Column | None = None,
                 max_iter: int = 100, tol: float = 1e-10) -> FittedModel:
    """Fit on ``df`` (kept in memory while fitting, released afterwards) and return the scorecard."""
    cols = [array_to_vector(enc.features()).alias("slots"),
            (F.col(spec.label) == F.lit(spec.positive)).cast("double").alias("label")]
    if weight is not None:
        cols.append(weight.cast("double").alias("weight"))
    # most slots of a row are zero, and the assembler then keeps only the others
    data = VectorAssembler(inputCols=["slots"], outputCol="features").transform(
        df.select(*cols)).drop("slots").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # reweighted least squares: about ten passes over the rows
        lr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="features", labelCol="label",
                                         regParam=0.0, maxIter=max_iter, tol=tol, fitIntercept=True)
        if weight is not None:
            lr = lr.setWeightCol("weight")
        model = lr.fit(data)
    finally:
        data.unpersist()
    coef = model.coefficients.toArray().tolist()
    rows: list[tuple] = [("intercept", None, None, float(model.intercept), None, None)]
    pos = 0
    for f in enc.categorical:
        levels = enc.levels[f]
        for level in levels[:-1]:
            rows.append(("level", f, level, float(coef[pos]), None, None))
            pos += 1
        rows.append(("level", f, levels[-1], 0.0, None, None))
    for c in enc.numeric:
        lo, hi = enc.minimum[c], enc.maximum[c]
        rows.append(("numeric", c, None, float(coef[pos]), float(lo), float(hi - lo)))
        pos += 1
    return FittedModel(enc, model, rows)
