"""Odds ratios against an independent fit, and the quality of models on records they haven't seen."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from outcomelab.operators.encoding import Encoding
from outcomelab.operators.inference import odds_ratios
from outcomelab.operators.training import fit_logistic
from outcomelab.plans import quality, requests, training
from outcomelab.plans.store import load_dictionary
from outcomelab.session import read_table
from outcomelab.spec import SURVEY as S
from outcomelab.spec import SurveySpec

SPEC = SurveySpec(key="id", label="y", positive="Yes", negative="No", write_time="t",
                  value_columns=("y", "x", "flat", "g"), numeric=("x", "flat"), categorical=("g",))


def test_odds_ratios_match_newtons_method(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(900):
        g, x = rnd.choice("aabbc"), round(rnd.gauss(20, 6), 1)
        chance = 1 / (1 + math.exp(3 - 0.1 * x - {"a": 0.0, "b": 0.8, "c": -0.4}[g]))
        rows.append((str(i), "Yes" if rnd.random() < chance else "No", x, 5.0, g))
    rows += [(f"only{i}", "Yes", 20.0, 5.0, "one outcome") for i in range(200)]
    df = spark.createDataFrame(rows, "id string, y string, x double, flat double, g string")
    enc = Encoding.fit(df, SPEC.categorical, SPEC.numeric)
    got = {(r.feature, r.category): r for r in odds_ratios(df, fit_logistic(df, enc, SPEC), SPEC).collect()}
    baseline = enc.levels["g"][-1]
    others = [level for level in "abc" if level != baseline]

    # rows of the level with one outcome don't affect the other estimates
    part = [r for r in rows if len(r[4]) == 1]
    x = np.array([[1.0, r[2], *(r[4] == level for level in others)] for r in part], float)
    y, w = np.array([r[1] == "Yes" for r in part], float), np.zeros(2 + len(others))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        inverse = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        w = w + inverse @ x.T @ (y - p)
    for key, value, error in zip([("x", None), *(("g", level) for level in others)], w[1:], np.sqrt(np.diag(inverse))[1:]):
        r = got[key]
        assert np.allclose([r.odds_ratio, r.ci_low, r.ci_high], np.exp([value, value - 1.96 * error, value + 1.96 * error]), rtol=1e-3)
    assert tuple(got["g", baseline])[3:] == (1.0, 1.0, 1.0) and got["x", None].n == len(rows)
    assert tuple(got["flat", None])[3:] == tuple(got["g", "one outcome"])[3:] == (None, None, None)


def test_live_quality_by_brute_force(spark, sf_dir):
    events, _ = requests.accepted_feedback(read_table(spark, sf_dir, "feedback_events"), load_dictionary(spark, sf_dir))
    cards = [r for r in read_table(spark, sf_dir, "scorecards").where("model_name = 'cardiac_risk'").collect()]
    weights = {(r.version, r.kind, r.feature, r.category): r for r in cards}
    begun = {r.version: r.published_at for r in cards}
    groups = {}
    for e in events.collect():
        version = max((v for v, at in begun.items() if at <= e.written_at), default=None)
        levels = [weights.get((version, "level", c, e[c])) for c in S.categorical]
        if version is None or None in levels:
            continue
        z = weights[version, "intercept", None, None].weight + sum(t.weight for t in levels)
        for c in S.numeric:
            t = weights[version, "numeric", c, None]
            z += t.weight * (e[c] - t.min_value) / t.value_range
        groups.setdefault((version, e.written_at.date().replace(day=1)), []).append((1 / (1 + math.exp(-z)), e.heartdisease == "Yes"))
    got = {(r.version, r.month): r for r in quality.live_model_quality_job(spark, sf_dir).collect()}
    assert got.keys() == groups.keys()
    for key, scored in groups.items():
        yes, no = [p for p, y in scored if y], [p for p, y in scored if not y]
        auc = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) if yes and no else None
        r = got[key]
        assert (r.n_scored, r.n_positive) == (len(scored), len(yes)) and (r.auc is None) == (auc is None)
        want = [np.mean([(p > 0.5) == y for p, y in scored]), np.mean([p for p, _ in scored]), len(yes) / len(scored), auc or 0]
        assert np.allclose([r.accuracy, r.mean_p, r.observed_rate, r.auc or 0], want)


def test_subgroup_quality_by_brute_force(spark, sf_dir):
    card = {(r.feature, r.category): r for r in training.weighted_logistic_fit_job(spark, sf_dir).collect()}
    stored = {r[0] for r in read_table(spark, sf_dir, "responses").select("id").collect()}
    events, _ = requests.accepted_feedback(read_table(spark, sf_dir, "feedback_events"), load_dictionary(spark, sf_dir))
    groups = {}
    for e in events.collect():
        if e.id in stored or any((c, e[c]) not in card for c in S.categorical):
            continue
        z = card[None, None].weight + sum(card[c, e[c]].weight for c in S.categorical)
        z += sum(card[c, None].weight * (e[c] - card[c, None].min_value) / card[c, None].value_range for c in S.numeric)
        for key in [("all", "all"), *((c, e[c]) for c in ("sex", "agecategory", "race"))]:
            groups.setdefault(key, []).append((1 / (1 + math.exp(-z)), e.heartdisease == "Yes"))
    got = {(r.feature, r.category): r for r in quality.subgroup_quality_job(spark, sf_dir).collect()}
    assert got.keys() == groups.keys() and len(got) > 10
    for key, scored in groups.items():
        yes, no = [p for p, y in scored if y], [p for p, y in scored if not y]
        r = got[key]
        assert (r.n, r.n_positive) == (len(scored), len(yes))
        if r.mean_p is None:  # some level occurs with one outcome only
            assert (r.sensitivity, r.specificity, r.auc) == (None, None, None)
            continue
        assert math.isclose(r.mean_p, np.mean(yes + no), rel_tol=1e-6)
        assert r.sensitivity is None if not yes else math.isclose(r.sensitivity, np.mean([p > 0.5 for p in yes]), abs_tol=1e-9)
        assert r.specificity is None if not no else math.isclose(r.specificity, np.mean([p <= 0.5 for p in no]), abs_tol=1e-9)
        auc = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) if yes and no else None
        assert r.auc is None if auc is None else math.isclose(r.auc, auc, abs_tol=1e-6)


def test_feedback_gain_shares_no_row(spark, sf_dir, monkeypatch):
    fitted, refit = [], training.refit_full
    monkeypatch.setattr(quality, "refit_full", lambda s, rows: fitted.append(rows) or refit(s, rows))
    tested, auc = [], quality.E.auc
    monkeypatch.setattr(quality.E, "auc", lambda df, *a: tested.append(df) or auc(df, *a))
    got = {r.variant: r for r in quality.feedback_gain(spark, sf_dir).collect()}
    assert [r.n_fit for r in (got["store"], got["store_and_feedback"])] == [rows.count() for rows in fitted]
    events, _ = requests.accepted_feedback(read_table(spark, sf_dir, "feedback_events"), load_dictionary(spark, sf_dir))
    used = {r[0] for rows in fitted for r in rows.select("id").collect()}
    later = [e for e in events.where(F.col("written_at") >= F.lit(quality.CUT_OFF)).collect() if e.id not in used]
    known = [[{r[0] for r in rows.select(c).distinct().collect()} for c in S.categorical] for rows in fitted]
    later = [e for e in later if all(e[c] in levels for each in known for c, levels in zip(S.categorical, each))]
    assert {r.n_test for r in got.values()} == {len(later)}
    assert {r.n_test_positive for r in got.values()} == {sum(e.heartdisease == "Yes" for e in later)}
    assert tested[0].count() == 2 * len(later) and all(r.auc > 0.6 for r in got.values())


def test_held_out_calibration_counts(spark, sf_dir):
    rows = quality.held_out_calibration_job(spark, sf_dir).collect()
    assert sum(r.n for r in rows) == training.predict_batch_job(spark, sf_dir).count()
    assert all(r.bin / 10 <= r.mean_p <= (r.bin + 1) / 10 for r in rows)
