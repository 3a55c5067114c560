"""The whole loop over one store: load, collect feedback, train, publish, score.

All steps share a :class:`~outcomelab.sources.record_store.RecordStore`.  Training reads
what loading and feedback wrote, and scoring reads the scorecard back that training
published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outcomelab.plans.loading import bulk_load, free_load_id
from outcomelab.plans.requests import judge_feedback, judge_requests, score_batch, split_feedback
from outcomelab.plans.store import load_dictionary, store_log, valid_current
from outcomelab.plans.training import publish, published_scorecards, refit_full
from outcomelab.session import materialize, read_table, scratch, work_dir
from outcomelab.sources.record_store import RecordStore
from outcomelab.sources.tables import write_version
from outcomelab.spec import SURVEY

S = SURVEY


def load_train_score(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Predictions for all requests by the model that the loaded and collected records give.

    ``out_dir`` gets the store (``records``), what was set aside (``records/rejected_lines``,
    ``rejected_events``), the published ``scorecards`` and ``models``, and the ``predictions``.
    """
    d = load_dictionary(spark, data_dir)
    store = RecordStore(spark, f"{out_dir}/records", S)
    store.append(store_log(spark, data_dir), "earlier-records")
    with scratch():
        events, rejected = split_feedback(materialize(judge_feedback(read_table(spark, data_dir, "feedback_events"), d), "events"))
        write_version(rejected, f"{out_dir}/rejected_events")
        store.append(events, "feedback")
    bulk_load(read_table(spark, data_dir, "survey_csv"), d, store, free_load_id(store))

    earlier = read_table(spark, data_dir, "scorecards")
    publish(spark, refit_full(spark, valid_current(store.log(), d)), out_dir, earlier)
    cards = published_scorecards(spark, out_dir, earlier)
    return score_batch(judge_requests(read_table(spark, data_dir, "score_requests"), d, cards), f"{out_dir}/predictions")


def load_train_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole loop, writing into a new output folder."""
    return load_train_score(spark, data_dir, work_dir(spark, "cycle"))
