"""Continuous ingestion and scoring with Structured Streaming.

* :func:`start_feedback_ingest` keeps collecting posted labelled records into
  the store's stream log; :func:`streamed_store` resolves that log.
* :func:`start_request_scoring` scores incoming requests with the scorecard
  version in force at arrival and stamps each prediction with it.
* :func:`start_request_volume` and :func:`start_feedback_class_counts` keep
  running aggregates in the state store.  Each batch writes the whole result as
  the next version of a table; ``read_current`` reads the last complete one.

Micro-batches are written with ``foreachBatch`` into a folder named by the
batch id, replacing that folder: a batch replayed after a failure rewrites
the same files, so output is exactly once.  One write holds accepted and
rejected rows as partitions by ``outcome``, so each body is decoded once.
Replays of one event in different batches are exact copies and collapse when
the output is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outcomelab.functions.ids import utc_day
from outcomelab.operators.dictionary import Dictionary
from outcomelab.operators.upsert import latest_by_key
from outcomelab.plans.requests import accepted_feedback, judge_feedback, judge_requests, predictions, split_feedback
from outcomelab.session import scratch, writing
from outcomelab.sources.tables import write_version
from outcomelab.spec import SURVEY

S = SURVEY


def _start(df: DataFrame, batch_fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_feedback_ingest(events: DataFrame, d: Dictionary, out_dir: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Accepted events as store rows, and rejected ones with reasons, to ``out_dir/feedback``.

    The stream log is kept apart from bulk-loaded files; :func:`streamed_store`
    resolves it to one row per record id.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with writing(batch.sparkSession):
            judge_feedback(batch, d).write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/feedback/batch={batch_id}")
    return _start(events, write_batch, checkpoint, available_now, "feedback_ingest")


def streamed_feedback(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(store_rows, rejected)`` of all batches so far."""
    return split_feedback(spark.read.parquet(f"{out_dir}/feedback"))


def streamed_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per record id: the accepted event with the latest arrival, ties by the greater event id."""
    log = streamed_feedback(spark, out_dir)[0]
    latest = latest_by_key(log, S.key, [S.write_time, "event_id"], carry=S.value_columns)
    return latest.select(*S.stored_columns)


def start_request_scoring(requests: DataFrame, d: Dictionary, cards: Callable[[], DataFrame],
                          out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Predictions stamped with the model version, and rejected requests with reasons, to ``out_dir/requests``.

    ``cards`` reads the scorecard rows for every batch, so versions published while the stream runs come into force.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch(), writing(batch.sparkSession):
            judge_requests(batch, d, cards(), as_of=True).write.mode("overwrite").partitionBy("outcome").parquet(
                f"{out_dir}/requests/batch={batch_id}")
    return _start(requests, write_batch, checkpoint, available_now, "request_scoring")


def streamed_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each request's prediction once (replays in other batches are identical copies)."""
    return predictions(spark.read.parquet(f"{out_dir}/requests")).dropDuplicates(["request_id"])


def _complete_to(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, path)
    return write_batch


def start_request_volume(requests: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Requests per origin and tumbling UTC hour; replayed request ids count once.

    No watermark is set, so late rows still update their window: the state
    store keeps the seen request ids and the window counts.
    """
    origin = F.when(F.col("origin") == "", F.lit("unknown")).otherwise(F.col("origin"))
    counted = (requests.select("request_id", "received_at", origin.alias("origin"))
               .dropDuplicates(["request_id"])
               .groupBy("origin", F.window("received_at", "1 hour"))
               .agg(F.count("*").alias("n_requests"))
               .select("origin", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "n_requests"))
    w = (counted.writeStream.outputMode("complete").foreachBatch(_complete_to(out_path))
         .option("checkpointLocation", checkpoint).queryName("request_volume"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_feedback_class_counts(events: DataFrame, d: Dictionary, out_path: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Running daily counts of accepted events by outcome class, each event id once."""
    rows, _ = accepted_feedback(events, d)
    lab = F.col(S.label)
    counted = rows.groupBy(utc_day(F.col(S.write_time)).alias("day")).agg(
        F.count("*").alias("n_accepted"), F.count_if(lab == S.positive).alias("n_positive"),
        F.count_if(lab == S.negative).alias("n_negative"))
    w = (counted.writeStream.outputMode("complete").foreachBatch(_complete_to(out_path))
         .option("checkpointLocation", checkpoint).queryName("feedback_class_counts"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
