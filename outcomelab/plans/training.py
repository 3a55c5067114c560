"""Rebalancing, encoding, training, held-out evaluation and publishing.

The training job splits the current valid records by key before anything is
fitted, rebalances only the training side, fits the encoding and the logistic
model there, and evaluates on the untouched test side.  The final model is
refitted on all rebalanced records (the store merged with collected
feedback) and published as the next scorecard version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.operators import evaluation as E
from outcomelab.operators.encoding import Encoding, level_index, one_hot
from outcomelab.operators.sampling import BalanceFactors, balance_factors, oversample, rebalance, rebalance_weighted, split_flag, undersample
from outcomelab.operators.scoring import predicted_class, sigmoid
from outcomelab.operators.training import FittedModel, fit_logistic
from outcomelab.plans.requests import accepted_feedback, judge_feedback, split_feedback
from outcomelab.plans.store import current_valid_rows, load_dictionary, store_log, valid_current
from outcomelab.session import materialize, read_table
from outcomelab.sources.tables import exists
from outcomelab.spec import SURVEY

S = SURVEY
SEED = 42
TRAIN_WEIGHT = 0.7
MODEL = "cardiac_risk"


def _stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid records, written once for jobs that read them to count and again to transform."""
    return materialize(current_valid_rows(spark, data_dir), "current-rows")


def _factors_frame(df: DataFrame) -> DataFrame:
    """Balance factors as a one-row DataFrame, computed by Spark from the class counts."""
    lab = F.col(S.label)
    c = df.agg(F.count_if(lab == S.positive).alias("p"), F.count_if(lab == S.negative).alias("q"))
    pos_min = F.col("p") <= F.col("q")
    m = F.when(pos_min, F.col("p")).otherwise(F.col("q"))
    n = F.col("p") + F.col("q")
    big = n - m
    ok = m > 0
    keep_div = F.floor(F.lit(2) * big / n)
    return c.select(
        F.when(pos_min, F.lit(S.positive)).otherwise(F.lit(S.negative)).alias("minority"),
        n.cast("bigint").alias("n_rows"), m.cast("bigint").alias("n_minority"), big.cast("bigint").alias("n_majority"),
        F.when(ok, big / m).alias("imbalance_ratio"),
        F.when(ok, F.floor(n / (F.lit(2) * m))).cast("bigint").alias("copies"),
        F.when(ok & (keep_div > 0), F.lit(1.0) / keep_div).alias("keep_fraction"))


def balance_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imbalance ratio and the replication and keep factors of the current records."""
    return _factors_frame(current_valid_rows(spark, data_dir))


def oversample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minority-class record repeated ``copies`` times."""
    rows = _stored_rows(spark, data_dir)
    f = balance_factors(rows, S)
    return oversample(rows, S, f.minority, f.copies or 0)


def undersample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority-class records kept with the keep fraction, by a hash of seed and id."""
    rows = _stored_rows(spark, data_dir)
    f = balance_factors(rows, S)
    f.require_both_classes()
    return undersample(rows, S, f.majority, f.keep_fraction, SEED)


def rebalance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled minority plus undersampled majority, duplicates kept."""
    rows = _stored_rows(spark, data_dir)
    return rebalance(rows, S, balance_factors(rows, S), SEED)


def rebalance_equalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classes resampled to about half of the current records each (size roughly kept)."""
    from outcomelab.operators.sampling import rebalance_equalize
    rows = _stored_rows(spark, data_dir)
    f = balance_factors(rows, S)
    n_pos = f.n_minority if f.minority == S.positive else f.n_majority
    return rebalance_equalize(rows, S, n_pos, f.n_rows - n_pos, SEED)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 70/30 train/test assignment per id, reproducible from the seed."""
    rows = current_valid_rows(spark, data_dir)
    return rows.select(S.key, split_flag(F.col(S.key), SEED, TRAIN_WEIGHT).alias("split"))


def string_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each categorical predictor indexed by descending frequency, ties by text."""
    return level_index(current_valid_rows(spark, data_dir), S.categorical)


def _encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Encoding]:
    rows = _stored_rows(spark, data_dir)
    return rows, Encoding.fit(rows, S.categorical, S.numeric)


def one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot and block width per record and predictor (baseline: null slot)."""
    rows, enc = _encoded(spark, data_dir)
    return one_hot(rows, enc, S.key)


def assemble_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric answers of each record as one array."""
    rows = current_valid_rows(spark, data_dir)
    return rows.select(S.key, F.array(*[F.col(c).cast("double") for c in S.numeric]).alias("numeric"))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric answer scaled to [0, 1] by the table's minimum and maximum."""
    rows = _stored_rows(spark, data_dir)
    enc = Encoding.fit(rows, (), S.numeric)
    return rows.select(S.key, *[enc.scaled(c).cast("double").alias(c) for c in S.numeric])


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's model feature vector: one-hot blocks, then scaled numerics."""
    rows, enc = _encoded(spark, data_dir)
    return rows.select(S.key, enc.features().alias("features"))


def logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on all current records, as scorecard rows."""
    rows = materialize(current_valid_rows(spark, data_dir), "fit-rows")
    enc = Encoding.fit(rows, S.categorical, S.numeric)
    return fit_logistic(rows, enc, S).table(spark)


def weighted_fit(rows: DataFrame) -> FittedModel:
    """The rebalanced fit of ``rows``, with weights in place of copied and left out rows."""
    f = balance_factors(rows, S)
    f.require_both_classes()
    w = F.when(F.col(S.label) == f.minority, F.lit(float(f.copies))).otherwise(F.lit(float(f.keep_fraction)))
    return fit_logistic(rows, Encoding.fit(rows, S.categorical, S.numeric, weight=w), S, weight=w)


def weighted_logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebalanced fit with minority rows weighted by the replication factor instead of copied."""
    return weighted_fit(_stored_rows(spark, data_dir)).table(spark)


def rebalanced_fit(rows: DataFrame, factors: BalanceFactors, seed: int) -> FittedModel:
    """The fit of the rebalanced rows, in which a weight stands for the copies of a row."""
    fitting, weight = rebalance_weighted(rows, S, factors, "_copies", seed), F.col("_copies")
    return fit_logistic(fitting, Encoding.fit(fitting, S.categorical, S.numeric, weight=weight), S, weight=weight)


# ----- the training run ----------------------------------------------------------

@dataclass
class TrainingRun:
    rows: DataFrame
    train: DataFrame
    test: DataFrame
    factors: BalanceFactors
    train_factors: BalanceFactors
    fitted: FittedModel
    n_train_rebalanced: int


def train_run(spark: SparkSession, rows: DataFrame, seed: int = SEED) -> TrainingRun:
    """Split by key, rebalance the training side only, fit there."""
    rows = materialize(rows.withColumn("_split", split_flag(F.col(S.key), seed, TRAIN_WEIGHT)), "split")
    factors = balance_factors(rows, S)
    factors.require_both_classes()
    train = rows.where(F.col("_split") == "train").drop("_split")
    test = rows.where(F.col("_split") == "test").drop("_split")
    tf = balance_factors(train, S)
    tf.require_both_classes()
    fitted = rebalanced_fit(train, tf, seed)
    kept = tf.n_majority if tf.keep_fraction >= 1.0 else undersample(train, S, tf.majority, tf.keep_fraction, seed).count()
    return TrainingRun(rows, train, test, factors, tf, fitted, int(tf.copies * tf.n_minority + kept))


def held_out_predictions(run: TrainingRun) -> DataFrame:
    """Test rows whose levels were all seen in training, scored with the trained scorecard."""
    card = run.fitted.scorecard()
    seen = run.test.where(run.fitted.encoding.seen())
    p = sigmoid(card.z())
    scored = seen.select(S.key, F.col(S.label).alias("actual"), p.alias("p_positive"))
    pred = predicted_class(F.col("p_positive"), S.positive, S.negative)
    return scored.select(S.key, "actual", "p_positive",
                         F.when(pred == S.positive, 1.0).otherwise(0.0).alias("prediction"), pred.alias("predicted"))


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model fitted on the rebalanced training split, as scorecard rows."""
    return train_run(spark, current_valid_rows(spark, data_dir)).fitted.table(spark)


def predict_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out test records scored with the trained model."""
    return held_out_predictions(train_run(spark, current_valid_rows(spark, data_dir)))


def summary_of(spark: SparkSession, run: TrainingRun) -> DataFrame:
    preds = materialize(held_out_predictions(run), "held-out")
    acc = E.accuracy(preds, "actual", "predicted").first()
    auc = E.auc(preds.withColumn("_g", F.lit(1)), ["_g"], "p_positive", F.col("actual") == S.positive).first()
    f = run.factors
    n_train = run.train.count()
    row = (f.n_rows, (f.n_minority if f.minority == S.positive else f.n_majority), f.imbalance_ratio,
           n_train, f.n_rows - n_train, run.n_train_rebalanced, acc.accuracy, auc.auc)
    schema = ("n_rows bigint, n_positive bigint, imbalance_ratio double, n_train bigint, n_test bigint, "
              "n_train_rebalanced bigint, accuracy double, auc double")
    return spark.createDataFrame([row], schema)


def training_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of a training run: counts, imbalance, split sizes, held-out accuracy and AUC."""
    return summary_of(spark, train_run(spark, current_valid_rows(spark, data_dir)))


# ----- final model ---------------------------------------------------------------

def merged_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid records of the store merged with accepted posted records."""
    d = load_dictionary(spark, data_dir)
    fb, _ = accepted_feedback(read_table(spark, data_dir, "feedback_events"), d)
    log = store_log(spark, data_dir).unionByName(fb.select(*S.stored_columns))
    return valid_current(log, d)


def refit_full(spark: SparkSession, rows: DataFrame, seed: int = SEED) -> FittedModel:
    rows = materialize(rows, "refit-rows")
    return rebalanced_fit(rows, balance_factors(rows, S), seed)


def refit_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final model: refit on all rebalanced records, collected feedback included."""
    return refit_full(spark, merged_valid_rows(spark, data_dir)).table(spark)


def published_scorecards(spark: SparkSession, published_dir: str, earlier: DataFrame) -> DataFrame:
    """The scorecard rows of ``earlier`` and of all models published under ``published_dir``."""
    path = f"{published_dir}/scorecards"
    return earlier.unionByName(spark.read.parquet(path)) if exists(spark, path) else earlier


def publish(spark: SparkSession, fitted: FittedModel, published_dir: str, existing: DataFrame,
            model_name: str = MODEL) -> DataFrame:
    """Append the model's rows under the next version of ``model_name`` and save the fitted model.

    ``existing`` holds the scorecards already published; the new version is
    one above the highest of that name, and earlier rows are never rewritten.
    """
    cards_path = f"{published_dir}/scorecards"
    existing = published_scorecards(spark, published_dir, existing)
    top = existing.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    version = int(top or 0) + 1
    now = datetime.now(timezone.utc).replace(microsecond=0)
    new = fitted.table(spark).select(
        F.lit(model_name).alias("model_name"), F.lit(version).cast("int").alias("version"),
        F.lit(now).cast("timestamp").alias("published_at"), "*")
    new.write.mode("append").parquet(cards_path)
    fitted.model.write().overwrite().save(f"{published_dir}/models/{model_name}/v{version}")
    written = spark.read.parquet(cards_path)
    return written.where((F.col("model_name") == model_name) & (F.col("version") == version))


def publish_scorecard(spark: SparkSession, data_dir: str, published_dir: str) -> DataFrame:
    """Refit on all records and publish the result as the next scorecard version."""
    fitted = refit_full(spark, merged_valid_rows(spark, data_dir))
    return publish(spark, fitted, published_dir, read_table(spark, data_dir, "scorecards"))


def train_publish_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole training job: validate, split, rebalance, fit, evaluate, refit and publish.

    Writes the records set aside by validation (with reasons) and the
    training summary under ``out_dir`` and returns the published rows.
    """
    from outcomelab.operators.dictionary import accepted_canonical, validate
    from outcomelab.plans.store import resolved_store
    d = load_dictionary(spark, data_dir)
    fb, fb_rejected = split_feedback(materialize(judge_feedback(read_table(spark, data_dir, "feedback_events"), d), "events"))
    store = materialize(resolved_store(store_log(spark, data_dir).unionByName(fb.select(*S.stored_columns)), S), "resolved-store")
    checked = validate(store, d, S)
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out_dir}/rejected_store")
    fb_rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_feedback")
    rows = materialize(accepted_canonical(store, d, S), "train-rows")
    run = train_run(spark, rows)
    summary_of(spark, run).write.mode("overwrite").parquet(f"{out_dir}/training_summary")
    fitted = refit_full(spark, rows)
    return publish(spark, fitted, out_dir, read_table(spark, data_dir, "scorecards"))


def publish_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on everything and publish the next version into a new output folder."""
    from outcomelab.session import work_dir
    return publish_scorecard(spark, data_dir, work_dir(spark, "publish"))


def train_publish_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job, writing into a new output folder."""
    from outcomelab.session import work_dir
    return train_publish_model(spark, data_dir, work_dir(spark, "train-publish"))


# ----- reference SQL (DuckDB) ----------------------------------------------------

def _reference_sql():
    from outcomelab.plans.store import CURRENT_VALID_SQL
    cur = f"WITH cur AS ({CURRENT_VALID_SQL})"
    counts = """cnt AS (SELECT count_if(heartdisease = 'Yes') AS p, count_if(heartdisease = 'No') AS q FROM cur),
f AS (SELECT CASE WHEN p <= q THEN 'Yes' ELSE 'No' END AS minority, p + q AS n,
             least(p, q) AS m, p + q - least(p, q) AS big FROM cnt),
fac AS (SELECT minority, CASE WHEN minority = 'Yes' THEN 'No' ELSE 'Yes' END AS majority, n, m, big,
        CASE WHEN m > 0 THEN floor(n / (2 * m)) END AS copies,
        CASE WHEN m > 0 AND floor(2 * big / n) > 0 THEN 1.0 / floor(2 * big / n) END AS keep_fraction FROM f)"""
    balance = f"""{cur}, {counts}
SELECT minority, n::BIGINT AS n_rows, m::BIGINT AS n_minority, big::BIGINT AS n_majority,
       CASE WHEN m > 0 THEN big / m END AS imbalance_ratio, copies::BIGINT AS copies, keep_fraction::DOUBLE AS keep_fraction
FROM fac"""
    over = f"""{cur}, {counts}
SELECT cur.* FROM cur, fac, range(CAST(coalesce(fac.copies, 0) AS BIGINT)) r(i) WHERE cur.heartdisease = fac.minority"""
    under = f"""{cur}, {counts}
SELECT cur.* FROM cur, fac WHERE cur.heartdisease = fac.majority
  AND (fac.keep_fraction >= 1 OR ('0x' || substr(md5('sample:{SEED}:' || cur.id), 1, 8))::BIGINT / 4294967296.0 < fac.keep_fraction)"""
    rebal = f"SELECT * FROM ({over}) UNION ALL SELECT * FROM ({under})"
    split = f"""{cur}
SELECT id, CASE WHEN ('0x' || substr(md5('split:{SEED}:' || id), 1, 8))::BIGINT / 4294967296.0 < {TRAIN_WEIGHT}
  THEN 'train' ELSE 'test' END AS split FROM cur"""
    long = " UNION ALL ".join(f"SELECT id, '{f}' AS feature, {f} AS category FROM cur" for f in S.categorical)
    index = f"""{cur}, lv AS ({long}),
c AS (SELECT feature, category, count(*) AS n FROM lv GROUP BY ALL)
SELECT feature, category, n::BIGINT AS n,
  (row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1)::INT AS level_index FROM c"""
    onehot = f"""{cur}, lv AS ({long}),
c AS (SELECT feature, category, count(*) AS n FROM lv GROUP BY ALL),
i AS (SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1 AS idx,
             count(*) OVER (PARTITION BY feature) AS levels FROM c)
SELECT lv.id, lv.feature, CASE WHEN i.idx < i.levels - 1 THEN i.idx END::INT AS slot, (i.levels - 1)::INT AS width
FROM lv JOIN i ON i.feature = lv.feature AND i.category = lv.category WHERE i.levels >= 2"""
    numeric = f"""{cur}
SELECT id, [{', '.join(f'{c}::DOUBLE' for c in S.numeric)}] AS numeric FROM cur"""
    scaled = ", ".join(
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
        for c in S.numeric)
    minmax = f"""{cur}
SELECT id, {scaled} FROM cur"""
    return balance, over, under, rebal, split, index, onehot, numeric, minmax


(BALANCE_FACTORS_SQL, OVERSAMPLE_SQL, UNDERSAMPLE_SQL, REBALANCE_SQL, TRAIN_TEST_SPLIT_SQL, STRING_INDEX_SQL,
 ONE_HOT_SQL, ASSEMBLE_NUMERIC_SQL, MINMAX_SCALE_SQL) = _reference_sql()
