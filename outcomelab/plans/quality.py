"""How good published and trained models are on records they haven't seen, and what moves them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.functions.ids import utc_day
from outcomelab.operators import evaluation as E
from outcomelab.operators.encoding import Encoding
from outcomelab.operators.inference import odds_ratios
from outcomelab.operators.scoring import pack_scorecards, predicted_class, score, sigmoid, terms_of, with_terms
from outcomelab.operators.training import fit_logistic
from outcomelab.operators.upsert import without_keys
from outcomelab.plans.requests import accepted_feedback
from outcomelab.plans.scoring import MODEL
from outcomelab.plans.store import current_valid_rows, load_dictionary, store_log, valid_current
from outcomelab.plans.training import held_out_predictions, refit_full, train_run, weighted_fit
from outcomelab.session import materialize, read_table
from outcomelab.spec import SURVEY

S = SURVEY
#: Feedback from this time on judges what the feedback before it was worth.
CUT_OFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def odds_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted odds ratios of every answer with 95 % confidence limits, over all current records."""
    rows = materialize(current_valid_rows(spark, data_dir), "fit-rows")
    return odds_ratios(rows, fit_logistic(rows, Encoding.fit(rows, S.categorical, S.numeric), S), S)


def live_model_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version judged by the labelled records posted while it was in force, month by month.

    An event counts for the version and month of its arrival, however late it is read.
    """
    events = materialize(accepted_feedback(
        read_table(spark, data_dir, "feedback_events"), load_dictionary(spark, data_dir))[0], "events")
    cards = read_table(spark, data_dir, "scorecards").where(F.col("model_name") == MODEL)
    terms = terms_of(pack_scorecards(cards, S.categorical, S.numeric), as_of=True)
    joined = with_terms(events, terms, F.lit(MODEL), F.col(S.write_time))
    scored = materialize(joined.select(
        "version", F.trunc(utc_day(F.col(S.write_time)), "month").alias("month"), F.col(S.label).alias("actual"),
        sigmoid(score(F.col("weights"), S.categorical, S.numeric)).alias("p")), "live-scores").where("p IS NOT NULL")
    keys, positive = ["version", "month"], F.col("actual") == S.positive
    right = predicted_class(F.col("p"), S.positive, S.negative) == F.col("actual")
    figures = scored.groupBy(*keys).agg(
        F.count("*").alias("n_scored"), F.count_if(positive).alias("n_positive"), F.avg(right.cast("double")).alias("accuracy"),
        F.avg("p").alias("mean_p"), F.avg(positive.cast("double")).alias("observed_rate"))
    return figures.join(E.auc(scored, keys, "p", positive).select(*keys, "auc"), keys)


def held_out_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probabilities against observed rates, over records held out from training."""
    held = held_out_predictions(train_run(spark, current_valid_rows(spark, data_dir)))
    return E.calibration(held, "p_positive", F.col("actual") == S.positive)


#: DuckDB SQL for :func:`scorecard_feature_importance_job`
SCORECARD_FEATURE_IMPORTANCE_SQL = """WITH s AS (
  SELECT model_name, version, feature, kind,
         CASE WHEN kind = 'numeric' THEN max(abs(weight)) ELSE max(weight) - min(weight) END AS spread
  FROM scorecards WHERE kind <> 'intercept' GROUP BY model_name, version, feature, kind)
SELECT *, (rank() OVER (PARTITION BY model_name, version ORDER BY spread DESC))::INT AS importance_rank FROM s"""


def scorecard_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each predictor can move the score of every published scorecard."""
    terms = read_table(spark, data_dir, "scorecards").where(F.col("kind") != "intercept")
    by_card = ["model_name", "version"]
    spread = F.when(F.col("kind") == "numeric", F.max(F.abs("weight"))).otherwise(F.max("weight") - F.min("weight"))
    return terms.groupBy(*by_card, "feature", "kind").agg(spread.alias("spread")).withColumn(
        "importance_rank", F.rank().over(Window.partitionBy(*by_card).orderBy(F.desc("spread"))))


def feedback_gain(spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF) -> DataFrame:
    """Models with and without the feedback before ``cut_off``, judged on the feedback since.

    Both are judged on the same events, whose records neither was fitted on and whose levels both know.
    """
    d = load_dictionary(spark, data_dir)
    events = materialize(accepted_feedback(read_table(spark, data_dir, "feedback_events"), d)[0], "events")
    collected = events.where(F.col(S.write_time) < cut_off).select(*S.stored_columns)
    log = store_log(spark, data_dir)
    rows = {"store": materialize(valid_current(log, d), "fit-rows"),
            "store_and_feedback": materialize(valid_current(log.unionByName(collected), d), "fit-rows")}
    fitted = {variant: refit_full(spark, fit_rows) for variant, fit_rows in rows.items()}

    test = events.where(F.col(S.write_time) >= cut_off)
    for variant, fit_rows in rows.items():
        test = without_keys(test, fit_rows, S.key).where(fitted[variant].encoding.seen())
    scores = F.array(*[F.struct(F.lit(v).alias("variant"), sigmoid(m.scorecard().z()).alias("p")) for v, m in fitted.items()])
    judged = materialize(test.select(F.col(S.label).alias("actual"), F.inline(scores)), "judged-events")
    positive = F.col("actual") == S.positive
    right = predicted_class(F.col("p"), S.positive, S.negative) == F.col("actual")
    accuracy = judged.groupBy("variant").agg(F.avg(right.cast("double")).alias("accuracy"))
    sizes = spark.createDataFrame([(v, r.count()) for v, r in rows.items()], "variant string, n_fit bigint")
    auc = E.auc(judged, ["variant"], "p", positive)
    return sizes.join(accuracy, "variant", "left").join(auc, "variant", "left").select(
        "variant", "n_fit", F.coalesce("n_scored", F.lit(0)).alias("n_test"),
        F.coalesce("n_positive", F.lit(0)).alias("n_test_positive"), "accuracy", "auc")


def feedback_gain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feedback collected so far makes the model better on the records that follow."""
    return feedback_gain(spark, data_dir)


def subgroup_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model fitted on the store works equally well for each sex, age band and race.

    It is judged on posted records that the store doesn't hold, over all of them and by group.  A
    level that occurs with one outcome only has no finite weight; then only the counts are given.
    """
    d, log = load_dictionary(spark, data_dir), store_log(spark, data_dir)
    rows = materialize(valid_current(log, d), "fit-rows")
    # valid records hold levels of the data dictionary only
    levels = rows.select(S.label, *S.categorical).unpivot([S.label], list(S.categorical), "feature", "category").groupBy(
        "feature", "category").agg((F.min(S.label) != F.max(S.label)).alias("both")).collect()
    finite = bool(levels) and all(r.both for r in levels)
    p = sigmoid(weighted_fit(rows).scorecard().z()) if finite else F.lit(None).cast("double")

    events = without_keys(accepted_feedback(read_table(spark, data_dir, "feedback_events"), d)[0], log, S.key)
    for c in S.categorical:
        events = events.where(F.col(c).isin([r.category for r in levels if r.feature == c]))
    groups = [F.struct(F.lit("all").alias("feature"), F.lit("all").alias("category")),
              *(F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in ("sex", S.age_band, "race"))]
    judged = materialize(events.select(F.col(S.label).alias("actual"), p.alias("p"), F.inline(F.array(*groups))), "judged-events")

    keys, positive = ["feature", "category"], F.col("actual") == S.positive
    right = F.when(F.col("p").isNotNull(), (predicted_class(F.col("p"), S.positive, S.negative) == F.col("actual")).cast("double"))
    figures = judged.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if(positive).alias("n_positive"), F.avg("p").alias("mean_p"),
        F.avg(F.when(positive, right)).alias("sensitivity"), F.avg(F.when(~positive, right)).alias("specificity"))
    return figures.join(E.auc(judged, keys, "p", positive).select(*keys, "auc"), keys)
