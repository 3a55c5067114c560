"""Jobs without reference SQL, checked by round trips, totals and their stated bounds."""

import datetime
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from outcomelab.plans import requests, training
from outcomelab.plans.store import current_valid_rows
from outcomelab.session import read_table
from outcomelab.spec import SURVEY as S


def test_approx_distinct_bodies_within_bound(spark, sf_dir):
    t = pq.read_table(f"{sf_dir}/score_requests.parquet").to_pylist()
    exact = {}
    for r in t:
        key = (r["origin"], r["received_at"].astimezone(datetime.timezone.utc).date())
        ids, bodies = exact.setdefault(key, (set(), set()))
        ids.add(r["request_id"])
        bodies.add(r["body"])
    got = requests.approx_distinct_records_job(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        ids, bodies = exact[(r.origin, r.day)]
        assert r.n_requests == len(ids)
        assert abs(r.approx_distinct_bodies - len(bodies)) <= 0.05 * len(bodies)
        assert r.approx_distinct_bodies <= r.n_requests


def test_json_envelope_round_trip(spark, sf_dir):
    rows = {r.id: r for r in current_valid_rows(spark, sf_dir).collect()}
    out = requests.json_envelope_job(spark, sf_dir).collect()
    assert len(out) == len(rows)
    for r in out:
        body = json.loads(r.body)
        assert set(body) == {"id", "arguments"} and body["id"] == "input"
        args = body["arguments"]
        assert set(args) == set(S.predictors)
        src = rows[r.id]
        for c in S.predictors:
            assert isinstance(args[c], str)
            if c in S.numeric:
                assert float(args[c]) == src[c]
            else:
                assert args[c] == src[c]


def test_origin_profile_totals(spark, sf_dir):
    table = read_table(spark, sf_dir, "score_requests")
    prof = requests.origin_request_profile_job(spark, sf_dir)
    tot = prof.agg(F.sum("n_rows"), F.sum("n_requests"), F.sum("n_rejected")).first()
    assert tot[0] == table.count()
    assert tot[1] == table.select("request_id").distinct().count()
    assert tot[2] == requests.request_rejections_job(spark, sf_dir).count()


def test_predictions_follow_the_trained_scorecard(spark, sf_dir):
    rows = current_valid_rows(spark, sf_dir)
    run = training.train_run(spark, rows)
    card = run.fitted.scorecard()
    preds = training.held_out_predictions(run)
    check = preds.join(run.test.select(S.key, card.z().alias("z")), S.key)
    worst = check.select(F.max(F.abs(F.col("p_positive") - 1 / (1 + F.exp(-F.col("z")))))).first()[0]
    assert worst < 1e-9
    assert preds.where((F.col("p_positive") > 0.5) != (F.col("predicted") == "Yes")).count() == 0


def test_publish_appends_next_version(spark, sf_dir, tmp_path):
    out = str(tmp_path / "published")
    first = training.publish_scorecard(spark, sf_dir, out).collect()
    assert {r.version for r in first} == {4} and {r.model_name for r in first} == {"cardiac_risk"}
    kinds = {r.kind for r in first}
    assert kinds == {"intercept", "numeric", "level"}
    second = training.publish_scorecard(spark, sf_dir, out).collect()
    assert {r.version for r in second} == {5}
    stored = spark.read.parquet(f"{out}/scorecards")
    assert stored.where("version = 4").count() == len(first)
