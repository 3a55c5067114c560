"""Posted records and scoring requests: decoding, validation and scoring.

Both arrive as JSON envelopes.  Replays of one event or request are exact
copies, so each job decodes and scores first (narrow, per row) and removes
replays last, when the rows are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.functions.envelopes import decode_envelope
from outcomelab.functions.ids import record_key, utc_day
from outcomelab.operators.dictionary import CANON_PREFIX, Dictionary, compact_sorted, with_canonical
from outcomelab.operators.scoring import (
    confidence, pack_scorecards, predicted_class, score, sigmoid, terms_of, with_terms)
from outcomelab.operators.upsert import upsert_latest, without_keys
from outcomelab.plans.store import load_dictionary, store_log
from outcomelab.session import read_table, work_dir
from outcomelab.sources.tables import exists, read_current, write_version
from outcomelab.spec import SURVEY

S = SURVEY
_TEXT_PREDICTORS = tuple(c for c in S.predictors if c not in S.numeric)


# ----- scoring requests ----------------------------------------------------------

def decode_requests(requests: DataFrame, d: Dictionary) -> DataFrame:
    """Typed requests with dictionary spellings (``_canon_<field>``), ``parse_ok`` and validation ``errors``.

    Numbers may be JSON numbers or text (sign, digits, fraction, exponent).
    """
    keep = ["request_id", "received_at", "origin", "model_name"]
    raw = decode_envelope(requests, "body", keep, _TEXT_PREDICTORS, S.numeric, allow_exponent=True)
    staged, canon = with_canonical(raw, d, _TEXT_PREDICTORS)
    errs = d.errors(S.predictors, S.numeric, canon=canon)
    return staged.withColumn("errors", F.when(F.col("parse_ok"), errs).otherwise(F.array().cast("array<string>")))


ACCEPTED, REJECTED = "accepted", "rejected"
_SCORED = ("request_id", "received_at", "origin", "model_name", "version", "p_positive", "predicted", "confidence")


def judge_requests(requests: DataFrame, d: Dictionary, cards: DataFrame, as_of: bool = False) -> DataFrame:
    """Each request once, scored or set aside: ``outcome``, the prediction columns and sorted ``reasons``.

    ``cards`` are scorecard rows.  The version is the highest of the model that the request
    names, or with ``as_of`` the highest one published when it arrived.  Requests are decoded
    and scored first; replays are exact copies and go once only these columns are left, which
    also keeps filters on the outcome from being pushed under the decoding.
    """
    dec = decode_requests(requests, d)
    terms = terms_of(pack_scorecards(cards, S.categorical, S.numeric), as_of)
    dec = with_terms(dec, terms, F.col("model_name"), F.col("received_at") if as_of else None)
    extra = compact_sorted([F.when(~F.col("_known"), F.lit("unknown_model")),
                            F.when(F.col("_known") & F.col("version").isNull(), F.lit("no_version_in_force"))])
    reasons = F.when(~F.col("parse_ok"), F.array(F.lit("malformed_body"))).otherwise(
        F.sort_array(F.concat(F.col("errors"), extra)))
    p = sigmoid(score(F.col("weights"), S.categorical, S.numeric, {f: F.col(CANON_PREFIX + f) for f in _TEXT_PREDICTORS}))
    judged = dec.select("request_id", "received_at", "origin", "model_name", "version", p.alias("p_positive"),
                        reasons.alias("reasons")).dropDuplicates(["request_id"])
    judged = judged.withColumn("predicted", predicted_class(F.col("p_positive"), S.positive, S.negative))
    judged = judged.withColumn("confidence", confidence(F.col("p_positive"), F.col("predicted"), S.positive))
    outcome = F.when(F.size("reasons") == 0, ACCEPTED).otherwise(REJECTED)
    return judged.select(*_SCORED, "reasons", outcome.alias("outcome"))


def predictions(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome") == ACCEPTED).select(*_SCORED)


def rejections(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome") == REJECTED).select("request_id", "received_at", "origin", "model_name", "reasons")


def _judged(spark: SparkSession, data_dir: str, as_of: bool = False) -> DataFrame:
    return judge_requests(read_table(spark, data_dir, "score_requests"), load_dictionary(spark, data_dir),
                          read_table(spark, data_dir, "scorecards"), as_of)


def score_batch(judged: DataFrame, out_dir: str) -> DataFrame:
    """Writes predictions and rejected requests in one pass and returns the predictions read back.

    They are partitions ``outcome=accepted`` and ``outcome=rejected`` of the table's next version.
    """
    write_version(judged, out_dir, ["outcome"])
    return predictions(read_current(judged.sparkSession, out_dir, judged.schema))


def score_batch_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored request with the current version of the model it names, and write the result."""
    return score_batch(_judged(spark, data_dir), work_dir(spark, "predictions"))


def score_asof_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored request with the model version in force when it arrived."""
    return predictions(_judged(spark, data_dir, as_of=True))


def predicted_rate_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and predicted-positive share per model version."""
    scored = predictions(_judged(spark, data_dir, as_of=True))
    pos = F.col("predicted") == S.positive
    return scored.groupBy("model_name", "version", utc_day(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("n_scored"), F.count_if(pos).alias("n_predicted_positive"),
        F.avg("p_positive").alias("mean_p")).withColumn(
        "positive_share", F.col("n_predicted_positive") / F.col("n_scored"))


def cast_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric answers of each request as doubles, null when not a number."""
    req = read_table(spark, data_dir, "score_requests")
    dec = decode_envelope(req, "body", ["request_id"], (), S.numeric, allow_exponent=True)
    return dec.select("request_id", *S.numeric).dropDuplicates(["request_id"])


def unknown_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values in requests that match no dictionary level, with request counts."""
    req = read_table(spark, data_dir, "score_requests")
    d = load_dictionary(spark, data_dir)
    per_req = decode_envelope(req, "body", ["request_id"], S.categorical, ()) \
        .dropDuplicates(["request_id"]).where("parse_ok")
    long = per_req.unpivot(["request_id"], list(S.categorical), "field", "value").where(F.col("value").isNotNull())
    canon = None
    for f in S.categorical:
        c = F.when(F.col("field") == f, d.canonical(f, F.col("value")))
        canon = c if canon is None else F.coalesce(canon, c)
    return long.where(canon.isNull()).groupBy("field", "value").agg(F.count("*").alias("n"))


def category_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level's share among valid requests next to its share among current stored records."""
    from outcomelab.plans.store import valid_current
    req = read_table(spark, data_dir, "score_requests")
    d = load_dictionary(spark, data_dir)
    per_req = decode_envelope(req, "body", ["request_id"], S.categorical, ()).dropDuplicates(["request_id"])
    staged, canon = with_canonical(per_req.where("parse_ok"), d, S.categorical)
    all_ok = d.is_valid(S.categorical, (), canon=canon)
    per_req = staged.where(all_ok).select("request_id", *[canon[f].alias(f) for f in S.categorical])
    store = valid_current(store_log(spark, data_dir), d)

    def shares(df: DataFrame, name: str) -> DataFrame:
        long = df.select(*S.categorical).unpivot([], list(S.categorical), "feature", "category")
        c = long.groupBy("feature", "category").agg(F.count("*").alias("n"))
        return c.select("feature", "category",
                        (F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).alias(name))

    j = shares(store, "store_share").join(shares(per_req, "request_share"), ["feature", "category"], "full_outer")
    j = j.fillna(0.0, ["store_share", "request_share"])
    return j.select("feature", "category", "store_share", "request_share",
                    (F.col("request_share") - F.col("store_share")).alias("diff"))


def approx_distinct_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact request count and approximate distinct bodies per origin and UTC day.

    Two aggregates over the same scan, joined on their (small) group keys:
    HyperLogLog sketches of the bodies (replays are exact copies, so they do
    not change the distinct count), and distinct request ids counted by
    grouping on the id first, which shuffles keys only.
    """
    req = read_table(spark, data_dir, "score_requests")
    day = utc_day(F.col("received_at")).alias("day")
    bodies = req.groupBy("origin", day).agg(F.approx_count_distinct("body", 0.01).alias("approx"))
    ids = req.select("origin", day, "request_id").distinct().groupBy("origin", "day").agg(
        F.count("*").alias("n_requests"))
    j = ids.join(bodies, ["origin", "day"])
    return j.select("origin", "day", "n_requests", F.least("approx", "n_requests").alias("approx_distinct_bodies"))


def origin_request_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin host: rows, distinct requests, rejected requests and active period."""
    req = read_table(spark, data_dir, "score_requests")
    origin = F.when(F.col("origin") == "", F.lit("unknown")).otherwise(F.col("origin"))
    base = req.groupBy(origin.alias("origin")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("request_id").alias("n_requests"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
    rejected = rejections(_judged(spark, data_dir))
    rej = rejected.groupBy(origin.alias("origin")).agg(F.count("*").alias("n_rejected"))
    return base.join(rej, "origin", "left").select(
        "origin", "n_rows", "n_requests", F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"),
        "first_seen", "last_seen")


# ----- posted labelled records ---------------------------------------------------

def decode_feedback(events: DataFrame) -> DataFrame:
    """Labelled record envelopes as typed rows, fields bound by name (replays kept)."""
    text_fields = ("id", *[c for c in S.value_columns if c not in S.numeric])
    dec = decode_envelope(events, "body", ["event_id", "received_at", "origin"], text_fields, S.numeric)
    return dec.select("event_id", "received_at", "origin", "parse_ok", F.col("id").alias("record_id"),
                      *S.value_columns)


def json_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled JSON envelopes as typed rows, one per event."""
    ev = read_table(spark, data_dir, "feedback_events")
    return decode_feedback(ev).dropDuplicates(["event_id"])


def feedback_reasons(decoded: DataFrame, d: Dictionary) -> Column:
    """Why an event is rejected: a malformed body, a missing id, or field errors; empty when accepted."""
    errs = d.errors(S.value_columns, S.numeric, canon={f: F.col(CANON_PREFIX + f) for f in S.text_columns})
    missing_id = F.when(F.col("record_id").isNull() | (F.col("record_id") == ""), F.lit("missing_id"))
    return F.when(~F.col("parse_ok"), F.array(F.lit("malformed_body"))).otherwise(
        F.sort_array(F.concat(errs, compact_sorted([missing_id]))))


def judge_feedback(events: DataFrame, d: Dictionary) -> DataFrame:
    """Each event once: ``event_id, origin, reasons, outcome`` and its columns as a store row."""
    dec, _ = with_canonical(decode_feedback(events), d, S.text_columns)
    # replays are exact copies; collapsing them here also keeps filters on the
    # outcome from being pushed under the decoding projection
    judged = dec.select(
        "event_id", "origin", feedback_reasons(dec, d).alias("reasons"), F.col("record_id").alias(S.key),
        *[F.col(CANON_PREFIX + c).alias(c) if c not in S.numeric else F.col(c) for c in S.value_columns],
        F.col("received_at").alias(S.write_time)).dropDuplicates(["event_id"])
    return judged.withColumn("outcome", F.when(F.size("reasons") == 0, ACCEPTED).otherwise(REJECTED))


def split_feedback(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(store_rows, rejected)``: accepted events as store rows (keeping ``event_id``) and rejects with reasons."""
    rows = judged.where(F.col("outcome") == ACCEPTED).select("event_id", *S.stored_columns)
    return rows, judged.where(F.col("outcome") == REJECTED).select(
        "event_id", F.col(S.write_time).alias("received_at"), "origin", "reasons")


def accepted_feedback(events: DataFrame, d: Dictionary) -> tuple[DataFrame, DataFrame]:
    return split_feedback(judge_feedback(events, d))


def feedback_batch_ingest(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Ingest posted records: append accepted events and rejects, then return the merged store.

    Accepted events go to ``store_dir/feedback`` and rejects to
    ``store_dir/rejected``; events already present (by event_id) are skipped,
    so a rerun appends nothing.  The store is the bulk log plus the feedback
    log, resolved to the latest write per id.
    """
    ev = read_table(spark, data_dir, "feedback_events")
    d = load_dictionary(spark, data_dir)
    rows, rejected = accepted_feedback(ev, d)
    fb_path, rej_path = f"{store_dir}/feedback", f"{store_dir}/rejected"
    rows = _only_new(spark, rows, fb_path)
    rejected = _only_new(spark, rejected, rej_path)
    rows.write.mode("append").parquet(fb_path)
    rejected.write.mode("append").parquet(rej_path)
    return merged_store(spark, data_dir, fb_path)


def _only_new(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    if not exists(spark, path):
        return df
    return without_keys(df, spark.read.parquet(path), "event_id")


def merged_store(spark: SparkSession, data_dir: str, feedback_path: str) -> DataFrame:
    """The store after merging the feedback log: latest write per id over both logs."""
    fb = spark.read.parquet(feedback_path).select(*S.stored_columns)
    log = store_log(spark, data_dir).unionByName(fb)
    return upsert_latest(log, S.key, S.write_time, S.value_columns)


def record_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A collision-free record key per event: UTC second, origin and sequence.

    Rows are partitioned once by (second, origin); replays collapse and the
    sequence is ranked inside that same partitioning, so one shuffle serves both.
    """
    ev = read_table(spark, data_dir, "feedback_events")
    sec = F.date_trunc("second", F.col("received_at"))
    origin = F.coalesce(F.nullif("origin", F.lit("")), F.lit("unknown"))  # before ranking: both forms share one sequence
    base = ev.select("event_id", "received_at", origin.alias("origin"), sec.alias("_sec")).repartition("_sec", "origin")
    uniq = base.groupBy("_sec", "origin", "event_id").agg(F.first("received_at").alias("received_at"))
    seq = F.row_number().over(Window.partitionBy("_sec", "origin").orderBy("event_id"))
    return uniq.select("event_id", record_key(F.col("received_at"), F.col("origin"), seq).alias("record_key"))


def json_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records written as scoring request envelopes (all values as text)."""
    from outcomelab.plans.store import current_valid_rows
    rows = current_valid_rows(spark, data_dir)
    args = F.struct(*[F.col(c).cast("string").alias(c) if c not in S.numeric
                      else _shortest_text(F.col(c)).alias(c) for c in S.predictors])
    body = F.to_json(F.struct(F.lit("input").alias("id"), args.alias("arguments")))
    return rows.select(S.key, body.alias("body"))


def _shortest_text(x: Column) -> Column:
    """Shortest decimal text of a double: whole numbers without a fraction (7, not 7.0)."""
    return F.when(x == F.floor(x), F.format_string("%d", x.cast("long"))).otherwise(x.cast("string"))


def feedback_batch_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posted records into a new store folder (twice: the rerun appends nothing)."""
    store_dir = work_dir(spark, "feedback-store")
    feedback_batch_ingest(spark, data_dir, store_dir)
    return feedback_batch_ingest(spark, data_dir, store_dir)


def rejected_records_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records counted by source (store, feedback, request) and reason."""
    from outcomelab.operators.dictionary import validate
    from outcomelab.plans.store import resolved_store
    d = load_dictionary(spark, data_dir)
    store = validate(resolved_store(store_log(spark, data_dir)), d, S).where(~F.col("accepted")) \
        .select(F.lit("store").alias("source"), F.col("errors").alias("reasons"))
    _, fb = accepted_feedback(read_table(spark, data_dir, "feedback_events"), d)
    rq = rejections(_judged(spark, data_dir))
    union = store.unionByName(fb.select(F.lit("feedback").alias("source"), "reasons")) \
        .unionByName(rq.select(F.lit("request").alias("source"), "reasons"))
    return union.select("source", F.explode("reasons").alias("reason")).groupBy("source", "reason") \
        .agg(F.count("*").alias("n"))


def request_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests set aside by batch scoring, one per request id, with sorted reasons."""
    return rejections(_judged(spark, data_dir))


# ----- reference SQL (DuckDB) ----------------------------------------------------

def _sql_ok(body: str = "body") -> str:
    return (f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' "
            f"AND json_type({body}, '$.arguments') = 'OBJECT' END, false)")


def _sql_num(field: str, exponent: bool, body: str = "body") -> str:
    pat = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$" if exponent else r"^[+-]?[0-9]+(\.[0-9]+)?$"
    path = f"'$.arguments.{field}'"
    return (f"CASE WHEN json_type({body}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER') "
            f"THEN json_extract({body}, {path})::DOUBLE "
            f"WHEN json_type({body}, {path}) = 'VARCHAR' AND regexp_matches(trim(json_extract_string({body}, {path})), '{pat}') "
            f"THEN trim(json_extract_string({body}, {path}))::DOUBLE END")


def _sql_text(field: str, body: str = "body") -> str:
    return f"json_extract_string({body}, '$.arguments.{field}')"


CAST_NUMERIC_SQL = f"""SELECT request_id, {', '.join(f'CASE WHEN ok THEN {_sql_num(f, True)} END AS {f}' for f in S.numeric)}
FROM (SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS body,
      {_sql_ok()} AS ok FROM score_requests)"""

JSON_INGEST_SQL = f"""SELECT event_id, received_at, origin, ok AS parse_ok,
  CASE WHEN ok THEN {_sql_text('id')} END AS record_id,
  {', '.join((f'CASE WHEN ok THEN {_sql_num(c, False)} END AS {c}' if c in S.numeric else f'CASE WHEN ok THEN {_sql_text(c)} END AS {c}') for c in S.value_columns)}
FROM (SELECT DISTINCT ON (event_id) event_id, received_at, origin,
      CASE WHEN json_valid(body) THEN body END AS body, {_sql_ok()} AS ok FROM feedback_events)"""

RECORD_ID_SQL = """SELECT event_id,
  strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '-' || CASE WHEN coalesce(origin, '') = '' THEN 'unknown' ELSE origin END
  || '-' || row_number() OVER (PARTITION BY date_trunc('second', received_at),
      CASE WHEN coalesce(origin, '') = '' THEN 'unknown' ELSE origin END ORDER BY event_id) AS record_key
FROM (SELECT DISTINCT ON (event_id) event_id, received_at, origin FROM feedback_events)"""


def _score_requests_sql(as_of: bool) -> str:
    from outcomelab.plans.store import _sql_canon, _sql_errors
    preds = S.predictors
    fields = ", ".join((f"CASE WHEN ok THEN {_sql_num(c, True)} END AS {c}" if c in S.numeric
                        else f"CASE WHEN ok THEN {_sql_text(c)} END AS {c}") for c in preds)
    when = " AND s.published_at <= v.received_at" if as_of else ""
    canon = ", ".join((c if c in S.numeric else f"{_sql_canon(c, c)} AS {c}") for c in preds)
    lv = " UNION ALL ".join(f"SELECT request_id, model_name, version, '{f}' AS feature, {f} AS category FROM acc"
                            for f in S.categorical)
    nv = " UNION ALL ".join(f"SELECT request_id, model_name, version, '{f}' AS feature, {f} AS x FROM acc"
                            for f in S.numeric)
    return f"""WITH req AS (SELECT DISTINCT ON (request_id) request_id, received_at, origin, model_name,
    CASE WHEN json_valid(body) THEN body END AS body, {_sql_ok()} AS ok FROM score_requests),
dec AS (SELECT request_id, received_at, origin, model_name, ok, {fields} FROM req),
chk AS (SELECT *, {_sql_errors(preds)} AS errs FROM dec),
v AS (SELECT chk.*, (SELECT max(version) FROM scorecards s WHERE s.model_name = chk.model_name) AS latest FROM chk),
w AS (SELECT v.*, (SELECT max(version) FROM scorecards s WHERE s.model_name = v.model_name{when}) AS version FROM v),
acc AS (SELECT request_id, received_at, origin, model_name, version, {canon} FROM w
        WHERE ok AND len(errs) = 0 AND latest IS NOT NULL AND version IS NOT NULL),
lv AS ({lv}),
nv AS ({nv}),
lz AS (SELECT lv.request_id, sum(s.weight) AS w, count(*) AS k FROM lv JOIN (SELECT DISTINCT * FROM scorecards) s
       ON s.model_name = lv.model_name AND s.version = lv.version AND s.kind = 'level'
       AND s.feature = lv.feature AND s.category = lv.category GROUP BY ALL),
nlev AS (SELECT model_name, version, count(DISTINCT feature) AS nf FROM scorecards WHERE kind = 'level' GROUP BY ALL),
nz AS (SELECT nv.request_id, CASE WHEN count(*) = count(s.weight * (nv.x - s.min_value) / s.value_range)
         THEN sum(s.weight * (nv.x - s.min_value) / s.value_range) END AS w FROM nv
       JOIN (SELECT DISTINCT * FROM scorecards) s ON s.model_name = nv.model_name AND s.version = nv.version AND s.kind = 'numeric'
       AND s.feature = nv.feature GROUP BY ALL),
z AS (SELECT acc.request_id, acc.received_at, acc.origin, acc.model_name, acc.version,
        1 / (1 + exp(-(ic.weight + CASE WHEN coalesce(nn.n, 0) = 0 THEN 0 ELSE nz.w END
        + CASE WHEN coalesce(lz.k, 0) = coalesce(nlev.nf, 0) THEN coalesce(lz.w, 0) END))) AS p_positive
      FROM acc JOIN (SELECT DISTINCT * FROM scorecards) ic ON ic.model_name = acc.model_name AND ic.version = acc.version AND ic.kind = 'intercept'
      LEFT JOIN (SELECT model_name, version, count(DISTINCT feature) AS n FROM scorecards WHERE kind = 'numeric' GROUP BY ALL) nn
        ON nn.model_name = acc.model_name AND nn.version = acc.version
      LEFT JOIN nz ON nz.request_id = acc.request_id LEFT JOIN lz ON lz.request_id = acc.request_id
      LEFT JOIN nlev ON nlev.model_name = acc.model_name AND nlev.version = acc.version)
SELECT request_id, received_at, origin, model_name, version, p_positive,
  CASE WHEN p_positive > 0.5 THEN 'Yes' WHEN p_positive IS NOT NULL THEN 'No' END AS predicted,
  CASE WHEN p_positive > 0.5 THEN p_positive ELSE 1 - p_positive END AS confidence
FROM z"""


SCORE_BATCH_REQUESTS_SQL = _score_requests_sql(False)
SCORE_ASOF_VERSION_SQL = _score_requests_sql(True)

PREDICTED_RATE_DAILY_SQL = f"""WITH sc AS ({SCORE_ASOF_VERSION_SQL})
SELECT model_name, version, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_scored,
  count(*) FILTER (WHERE predicted = 'Yes')::BIGINT AS n_predicted_positive, avg(p_positive) AS mean_p,
  count(*) FILTER (WHERE predicted = 'Yes') / count(*) AS positive_share
FROM sc GROUP BY ALL"""


def _feedback_ingest_sql() -> str:
    from outcomelab.plans.store import _sql_canon, _sql_errors
    canon = ", ".join((c if c in S.numeric else f"{_sql_canon(c, c)} AS {c}") for c in S.value_columns)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in S.value_columns)
    return f"""WITH ev AS ({JSON_INGEST_SQL}),
acc AS (SELECT record_id AS id, {canon}, received_at AS written_at FROM ev
        WHERE parse_ok AND record_id IS NOT NULL AND record_id <> '' AND len({_sql_errors(S.value_columns)}) = 0),
log AS (SELECT {', '.join(S.stored_columns)} FROM responses UNION ALL SELECT * FROM acc)
SELECT {', '.join(S.stored_columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY written_at DESC, {order}) AS rn FROM log) WHERE rn = 1"""


FEEDBACK_BATCH_INGEST_SQL = _feedback_ingest_sql()


def _request_profile_sql():
    from outcomelab.plans.store import CURRENT_VALID_SQL, _sql_canon, _WS, _FOLD
    decoded = f"""req AS (SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN body END AS body,
    {_sql_ok()} AS ok FROM score_requests),
dec AS (SELECT request_id, {', '.join(f'{_sql_text(c)} AS {c}' for c in S.categorical)} FROM req WHERE ok)"""
    vals = " UNION ALL ".join(f"SELECT '{c}' AS field, {c} AS value FROM dec WHERE {c} IS NOT NULL" for c in S.categorical)
    unknown = f"""WITH {decoded}, v AS ({vals})
SELECT field, value, count(*)::BIGINT AS n FROM v
WHERE NOT EXISTS (SELECT 1 FROM field_domains d WHERE d.field = v.field AND d.level IS NOT NULL
                  AND translate(d.level, {_FOLD}) = translate(trim(v.value, {_WS}), {_FOLD}))
GROUP BY field, value"""
    canon = ", ".join(f"{_sql_canon(c, c)} AS {c}" for c in S.categorical)
    all_ok = " AND ".join(f"{c} IS NOT NULL" for c in S.categorical)
    long_req = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS category FROM okr" for c in S.categorical)
    long_cur = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS category FROM cur" for c in S.categorical)
    drift = f"""WITH cur AS ({CURRENT_VALID_SQL}), {decoded},
cr AS (SELECT {canon} FROM dec),
okr AS (SELECT * FROM cr WHERE {all_ok}),
rc AS (SELECT feature, category, count(*) AS n FROM ({long_req}) GROUP BY feature, category),
sc AS (SELECT feature, category, count(*) AS n FROM ({long_cur}) GROUP BY feature, category),
rs AS (SELECT feature, category, n / sum(n) OVER (PARTITION BY feature) AS request_share FROM rc),
ss AS (SELECT feature, category, n / sum(n) OVER (PARTITION BY feature) AS store_share FROM sc)
SELECT coalesce(ss.feature, rs.feature) AS feature, coalesce(ss.category, rs.category) AS category,
       coalesce(store_share, 0.0) AS store_share, coalesce(request_share, 0.0) AS request_share,
       coalesce(request_share, 0.0) - coalesce(store_share, 0.0) AS diff
FROM ss FULL OUTER JOIN rs ON ss.feature = rs.feature AND ss.category = rs.category"""
    return unknown, drift


UNKNOWN_LEVELS_SQL, CATEGORY_DRIFT_SQL = _request_profile_sql()


def _rejected_summary_sql() -> str:
    from outcomelab.plans.store import LATEST_SQL, _sql_errors
    preds = S.predictors
    req_fields = ", ".join((f"CASE WHEN ok THEN {_sql_num(c, True)} END AS {c}" if c in S.numeric
                            else f"CASE WHEN ok THEN {_sql_text(c)} END AS {c}") for c in preds)
    return f"""WITH st AS (SELECT {_sql_errors(S.value_columns)} AS reasons FROM ({LATEST_SQL})),
fe AS (SELECT CASE WHEN NOT parse_ok THEN ['malformed_body']
         ELSE list_sort(list_concat({_sql_errors(S.value_columns)},
              CASE WHEN record_id IS NULL OR record_id = '' THEN ['missing_id'] ELSE [] END)) END AS reasons
       FROM ({JSON_INGEST_SQL})),
req AS (SELECT DISTINCT ON (request_id) request_id, model_name, CASE WHEN json_valid(body) THEN body END AS body,
        {_sql_ok()} AS ok FROM score_requests),
dec AS (SELECT model_name, ok, {req_fields} FROM req),
rq AS (SELECT CASE WHEN NOT ok THEN ['malformed_body']
         ELSE list_sort(list_concat({_sql_errors(preds)},
              CASE WHEN model_name IN (SELECT model_name FROM scorecards) THEN [] ELSE ['unknown_model'] END)) END AS reasons
       FROM dec),
allr AS (SELECT 'store' AS source, unnest(reasons) AS reason FROM st
         UNION ALL SELECT 'feedback', unnest(reasons) FROM fe
         UNION ALL SELECT 'request', unnest(reasons) FROM rq)
SELECT source, reason, count(*)::BIGINT AS n FROM allr GROUP BY source, reason"""


REJECTED_RECORDS_SUMMARY_SQL = _rejected_summary_sql()
