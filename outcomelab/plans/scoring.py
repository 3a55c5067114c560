"""Scoring and evaluation jobs with the published scorecards.

Current records are scored with the latest version of ``cardiac_risk``;
stored scoring requests are scored with the model they name, either its
current version or the version in force when the request arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.operators import evaluation as E
from outcomelab.operators.scoring import (
    confidence, latest_scorecard, pack_scorecards, predicted_class, score, sigmoid)
from outcomelab.plans.store import CURRENT_VALID_SQL, current_valid_rows
from outcomelab.session import materialize, read_table
from outcomelab.spec import SURVEY

S = SURVEY
MODEL = "cardiac_risk"
THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records, written first.

    Joined as they are, Spark would derive conditions for the join from the dictionary checks of
    all columns, in every combination of their old and new names, which takes longer than to score.
    """
    return materialize(current_valid_rows(spark, data_dir).select(S.key, S.label, *S.predictors), "current-records")


def _scored_current(spark: SparkSession, data_dir: str, model: str = MODEL) -> DataFrame:
    """Current records with ``z``, ``p_negative`` and ``p_positive`` from the model's latest scorecard.

    One scorecard has as many rows as the predictors have levels, whatever the number of others.  It
    becomes part of the projection, so records are neither written nor joined.
    """
    z = latest_scorecard(read_table(spark, data_dir, "scorecards"), model).z()
    scored = current_valid_rows(spark, data_dir).select(S.key, S.label, z.alias("z"))
    p = sigmoid(F.col("z"))
    return scored.select(S.key, S.label, "z", (F.lit(1.0) - p).alias("p_negative"), p.alias("p_positive"))


def score_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each class for every current record, with the latest scorecard."""
    return _scored_current(spark, data_dir).select(S.key, "z", "p_negative", "p_positive")


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scored_current(spark, data_dir).where(F.col("p_positive").isNotNull())
    return s.withColumn("predicted", predicted_class(F.col("p_positive"), S.positive, S.negative))


def predicted_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and its index (1.0 positive, 0.0 negative) per scored record."""
    p = _predicted(spark, data_dir)
    return p.select(S.key, "predicted", F.when(F.col("predicted") == S.positive, 1.0).otherwise(0.0).alias("prediction"))


def prediction_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of the predicted class per scored record."""
    p = _predicted(spark, data_dir)
    return p.select(S.key, "predicted", confidence(F.col("p_positive"), F.col("predicted"), S.positive).alias("confidence"))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual class by predicted class, all four cells present."""
    return E.confusion(_predicted(spark, data_dir), S.label, "predicted", [S.negative, S.positive])


def accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored current records whose predicted class is the actual class."""
    return E.accuracy(_predicted(spark, data_dir), S.label, "predicted")


def calibration_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed rate in ten probability bins."""
    s = _scored_current(spark, data_dir).where(F.col("p_positive").isNotNull())
    return E.calibration(s, "p_positive", F.col(S.label) == S.positive)


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts at thresholds 0.05 .. 0.95."""
    s = _scored_current(spark, data_dir).where(F.col("p_positive").isNotNull())
    return E.threshold_sweep(s, "p_positive", F.col(S.label) == S.positive, THRESHOLDS)


def scorecard_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-in AUC of every published scorecard version on the current records."""
    packed = pack_scorecards(read_table(spark, data_dir, "scorecards"), S.categorical, S.numeric)
    versions = F.array(*[F.struct(F.lit(r["model_name"]).alias("model_name"), F.lit(r["version"]).alias("version"))
                         for r in packed.select("model_name", "version").collect()])
    # the job reports on every record under every version, so rows multiply by design
    every = _records(spark, data_dir).select(S.label, *S.predictors, F.inline(versions))
    long = every.join(packed, ["model_name", "version"]).select(S.label, "model_name", "version",
                        sigmoid(score(F.col("weights"), S.categorical, S.numeric)).alias("p"))
    out = E.auc(long, ["model_name", "version"], "p", F.col(S.label) == S.positive)
    return out.select("model_name", "version", "n_scored", "n_positive", "auc")


def latest_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the highest version of each model."""
    cards = read_table(spark, data_dir, "scorecards")
    latest = cards.groupBy("model_name").agg(F.max("version").alias("version"))
    return cards.join(latest, ["model_name", "version"], "left_semi")


def scorecard_version_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight changes between each version and the next lower version of a model."""
    cards = read_table(spark, data_dir, "scorecards")
    versions = cards.select("model_name", "version").distinct()
    w = Window.partitionBy("model_name").orderBy("version")
    pairs = versions.select("model_name", F.lag("version").over(w).alias("from_version"),
                            F.col("version").alias("to_version")).where(F.col("from_version").isNotNull())
    keys = ["kind", "feature", "category"]
    old = cards.select("model_name", F.col("version").alias("from_version"), *keys, F.col("weight").alias("weight_from"))
    new = cards.select("model_name", F.col("version").alias("to_version"), *keys, F.col("weight").alias("weight_to"))
    a = pairs.join(old, ["model_name", "from_version"]).alias("a")
    b = pairs.join(new, ["model_name", "to_version"]).alias("b")
    cols = ["model_name", "from_version", "to_version", *keys]
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]
    j = a.join(b, cond, "full_outer")
    return j.select(*[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in cols],
                    F.col("a.weight_from"), F.col("b.weight_to"),
                    (F.col("b.weight_to") - F.col("a.weight_from")).alias("delta"))


# ----- reference SQL (DuckDB) ----------------------------------------------------

_FEATURE_VALUE = "CASE c.feature " + " ".join(
    f"WHEN '{f}' THEN cur.{f}" for f in S.numeric) + " END"
_LEVEL_VALUE = "CASE c.feature " + " ".join(
    f"WHEN '{f}' THEN cur.{f}" for f in S.categorical) + " END"


def _z_sql(card: str) -> str:
    return f"""(SELECT weight FROM {card} c WHERE c.kind = 'intercept')
  + coalesce((SELECT CASE WHEN count(*) = count(c.weight * ({_FEATURE_VALUE} - c.min_value) / c.value_range)
                 THEN sum(c.weight * ({_FEATURE_VALUE} - c.min_value) / c.value_range) END
              FROM {card} c WHERE c.kind = 'numeric'), CASE WHEN EXISTS (SELECT 1 FROM {card} c WHERE c.kind = 'numeric') THEN NULL ELSE 0 END)
  + (SELECT CASE WHEN count(*) = (SELECT count(DISTINCT feature) FROM {card} c2 WHERE c2.kind = 'level') THEN sum(c.weight) END
     FROM {card} c WHERE c.kind = 'level' AND c.category = {_LEVEL_VALUE})"""


_LATEST_CARD = """card AS (SELECT DISTINCT * FROM scorecards WHERE model_name = 'cardiac_risk'
  AND version = (SELECT max(version) FROM scorecards WHERE model_name = 'cardiac_risk'))"""

SCORE_RECORDS_SQL = f"""WITH cur AS ({CURRENT_VALID_SQL}), {_LATEST_CARD},
z AS (SELECT id, heartdisease, {_z_sql('card')} AS z FROM cur)
SELECT id, z, 1 - 1 / (1 + exp(-z)) AS p_negative, 1 / (1 + exp(-z)) AS p_positive FROM z"""

_PRED = f"""WITH s AS ({SCORE_RECORDS_SQL.replace('SELECT id, z, 1 - 1', 'SELECT id, heartdisease, z, 1 - 1', 1)}),
pr AS (SELECT *, CASE WHEN p_positive > 0.5 THEN 'Yes' ELSE 'No' END AS predicted FROM s WHERE p_positive IS NOT NULL)"""

PREDICTED_CLASS_SQL = f"""{_PRED}
SELECT id, predicted, CASE WHEN predicted = 'Yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM pr"""

PREDICTION_CONFIDENCE_SQL = f"""{_PRED}
SELECT id, predicted, CASE WHEN predicted = 'Yes' THEN p_positive ELSE 1 - p_positive END AS confidence FROM pr"""

CONFUSION_MATRIX_SQL = f"""{_PRED}
SELECT a.c AS actual, p.c AS predicted,
       (SELECT count(*) FROM pr WHERE pr.heartdisease = a.c AND pr.predicted = p.c)::BIGINT AS n
FROM (VALUES ('No'), ('Yes')) a(c), (VALUES ('No'), ('Yes')) p(c)"""

ACCURACY_SQL = f"""{_PRED}
SELECT count(*)::BIGINT AS n, avg(CASE WHEN predicted = heartdisease THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM pr"""

CALIBRATION_BINS_SQL = f"""{_PRED}
SELECT least(floor(10 * p_positive), 9)::INT AS bin, count(*)::BIGINT AS n, avg(p_positive) AS mean_p,
       avg(CASE WHEN heartdisease = 'Yes' THEN 1.0 ELSE 0.0 END)::DOUBLE AS observed_rate
FROM pr GROUP BY 1"""

THRESHOLD_SWEEP_SQL = f"""{_PRED}
SELECT t.threshold::DOUBLE AS threshold,
  count_if(p_positive > t.threshold AND heartdisease = 'Yes')::BIGINT AS tp,
  count_if(p_positive > t.threshold AND heartdisease <> 'Yes')::BIGINT AS fp,
  count_if(p_positive <= t.threshold AND heartdisease <> 'Yes')::BIGINT AS tn,
  count_if(p_positive <= t.threshold AND heartdisease = 'Yes')::BIGINT AS fn
FROM pr, (SELECT round(0.05 * i, 2) AS threshold FROM range(1, 20) r(i)) t GROUP BY t.threshold"""

SCORECARD_AUC_SQL = f"""WITH cur AS ({CURRENT_VALID_SQL}),
versions AS (SELECT DISTINCT model_name, version FROM scorecards),
lv AS (SELECT id, 'agecategory' AS feature, agecategory AS category FROM cur UNION ALL SELECT id, 'smoking' AS feature, smoking AS category FROM cur UNION ALL SELECT id, 'alcoholdrinking' AS feature, alcoholdrinking AS category FROM cur UNION ALL SELECT id, 'stroke' AS feature, stroke AS category FROM cur UNION ALL SELECT id, 'diffwalking' AS feature, diffwalking AS category FROM cur UNION ALL SELECT id, 'sex' AS feature, sex AS category FROM cur UNION ALL SELECT id, 'race' AS feature, race AS category FROM cur UNION ALL SELECT id, 'diabetic' AS feature, diabetic AS category FROM cur UNION ALL SELECT id, 'physicalactivity' AS feature, physicalactivity AS category FROM cur UNION ALL SELECT id, 'genhealth' AS feature, genhealth AS category FROM cur UNION ALL SELECT id, 'asthma' AS feature, asthma AS category FROM cur UNION ALL SELECT id, 'kidneydisease' AS feature, kidneydisease AS category FROM cur UNION ALL SELECT id, 'skincancer' AS feature, skincancer AS category FROM cur),
nv AS (SELECT id, 'bmi' AS feature, bmi AS x FROM cur UNION ALL SELECT id, 'physicalhealth' AS feature, physicalhealth AS x FROM cur UNION ALL SELECT id, 'mentalhealth' AS feature, mentalhealth AS x FROM cur UNION ALL SELECT id, 'sleeptime' AS feature, sleeptime AS x FROM cur),
lz AS (SELECT s.model_name, s.version, lv.id, sum(s.weight) AS w, count(*) AS k FROM lv JOIN (SELECT DISTINCT * FROM scorecards) s
       ON s.kind = 'level' AND s.feature = lv.feature AND s.category = lv.category GROUP BY ALL),
nlev AS (SELECT model_name, version, count(DISTINCT feature) AS nf FROM scorecards WHERE kind = 'level' GROUP BY ALL),
nz AS (SELECT s.model_name, s.version, nv.id, CASE WHEN count(*) = count(s.weight * (nv.x - s.min_value) / s.value_range)
         THEN sum(s.weight * (nv.x - s.min_value) / s.value_range) END AS w FROM nv
       JOIN (SELECT DISTINCT * FROM scorecards) s ON s.kind = 'numeric' AND s.feature = nv.feature GROUP BY ALL),
ic AS (SELECT DISTINCT model_name, version, weight FROM scorecards WHERE kind = 'intercept'),
nn AS (SELECT model_name, version, count(DISTINCT feature) AS n FROM scorecards WHERE kind = 'numeric' GROUP BY ALL),
scored AS (
  SELECT v.model_name, v.version, cur.heartdisease = 'Yes' AS y,
         1 / (1 + exp(-(ic.weight + CASE WHEN coalesce(nn.n, 0) = 0 THEN 0 ELSE nz.w END
              + CASE WHEN coalesce(lz.k, 0) = coalesce(nlev.nf, 0) THEN coalesce(lz.w, 0) END))) AS p
  FROM cur CROSS JOIN versions v
  JOIN ic ON ic.model_name = v.model_name AND ic.version = v.version
  LEFT JOIN nn ON nn.model_name = v.model_name AND nn.version = v.version
  LEFT JOIN nz ON nz.model_name = v.model_name AND nz.version = v.version AND nz.id = cur.id
  LEFT JOIN lz ON lz.model_name = v.model_name AND lz.version = v.version AND lz.id = cur.id
  LEFT JOIN nlev ON nlev.model_name = v.model_name AND nlev.version = v.version),
ranked AS (SELECT *, avg(rn) OVER (PARTITION BY model_name, version, p) AS r FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY p) AS rn FROM scored WHERE p IS NOT NULL)),
agg AS (SELECT model_name, version, count(*) AS n, count(*) FILTER (WHERE y) AS np,
  CASE WHEN count(*) FILTER (WHERE y) > 0 AND count(*) FILTER (WHERE NOT y) > 0 THEN
    (sum(CASE WHEN y THEN r ELSE 0 END) - count(*) FILTER (WHERE y) * (count(*) FILTER (WHERE y) + 1) / 2.0)
    / (count(*) FILTER (WHERE y) * count(*) FILTER (WHERE NOT y)) END AS auc
  FROM ranked GROUP BY model_name, version)
SELECT v.model_name, v.version, coalesce(agg.n, 0)::BIGINT AS n_scored, coalesce(agg.np, 0)::BIGINT AS n_positive, agg.auc
FROM versions v LEFT JOIN agg ON agg.model_name = v.model_name AND agg.version = v.version"""

LATEST_SCORECARD_SQL = """SELECT * FROM scorecards s
WHERE version = (SELECT max(version) FROM scorecards t WHERE t.model_name = s.model_name)"""

SCORECARD_VERSION_DIFF_SQL = """WITH v AS (SELECT DISTINCT model_name, version FROM scorecards),
pairs AS (SELECT model_name, lag(version) OVER (PARTITION BY model_name ORDER BY version) AS from_version,
                 version AS to_version FROM v),
p AS (SELECT * FROM pairs WHERE from_version IS NOT NULL),
a AS (SELECT p.*, s.kind, s.feature, s.category, s.weight AS weight_from FROM p JOIN (SELECT DISTINCT * FROM scorecards) s
      ON s.model_name = p.model_name AND s.version = p.from_version),
b AS (SELECT p.*, s.kind, s.feature, s.category, s.weight AS weight_to FROM p JOIN (SELECT DISTINCT * FROM scorecards) s
      ON s.model_name = p.model_name AND s.version = p.to_version)
SELECT coalesce(a.model_name, b.model_name) AS model_name, coalesce(a.from_version, b.from_version) AS from_version,
       coalesce(a.to_version, b.to_version) AS to_version, coalesce(a.kind, b.kind) AS kind,
       coalesce(a.feature, b.feature) AS feature, coalesce(a.category, b.category) AS category,
       a.weight_from, b.weight_to, b.weight_to - a.weight_from AS delta
FROM a FULL OUTER JOIN b ON a.model_name = b.model_name AND a.from_version = b.from_version
  AND a.to_version = b.to_version AND a.kind IS NOT DISTINCT FROM b.kind
  AND a.feature IS NOT DISTINCT FROM b.feature AND a.category IS NOT DISTINCT FROM b.category"""
