"""Profiles, sampling, evaluation and training checked against brute force on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from outcomelab.operators import evaluation as E
from outcomelab.operators import profiling as P
from outcomelab.operators.encoding import Encoding, level_index
from outcomelab.operators.sampling import BalanceFactors, balance_factors, key_uniform, rebalance, rebalance_weighted, split_flag
from outcomelab.operators.training import fit_logistic
from outcomelab.spec import SurveySpec

SPEC = SurveySpec(key="id", label="y", positive="Yes", negative="No", write_time="t",
                  value_columns=("y", "x", "g"), numeric=("x",), categorical=("g",))


def _frame(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c"])
        x = round(rnd.gauss(5, 2), 2)
        p = 1 / (1 + math.exp(-(-2 + 0.4 * x + {"a": 0.0, "b": 1.0, "c": -0.5}[g])))
        rows.append((str(i), "Yes" if rnd.random() < p else "No", x, g))
    return spark.createDataFrame(rows, "id string, y string, x double, g string")


def test_auc_matches_pair_count(spark):
    rnd = random.Random(1)
    data = [("m", round(rnd.random(), 1), rnd.random() < 0.3) for _ in range(300)]
    df = spark.createDataFrame(data, "g string, p double, y boolean").repartition(7)
    got = E.auc(df, ["g"], "p", F.col("y")).first().auc
    pos = [p for _, p, y in data if y]
    neg = [p for _, p, y in data if not y]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12


def test_density_integrates_to_one_and_binned_is_close(spark):
    df = _frame(spark)
    exact = P.density_by_cohort(df, ["x"], SPEC).collect()
    binned = {(r.cohort, r.grid_index): r.density for r in P.density_binned(df, ["x"], SPEC).collect()}
    for cohort in ("Yes", "No", "Total"):
        pts = sorted((r.grid_index, r.x, r.density) for r in exact if r.cohort == cohort)
        assert len(pts) == 200
        area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
        assert abs(area - 1) < 0.01
        for i, _, dens in pts:
            assert abs(binned[(cohort, i)] - dens) <= max(0.01 * dens, 1e-6)


def test_split_is_reproducible_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"))
    a = {r.id: r.s for r in df.select("id", split_flag(F.col("id"), 42).alias("s")).collect()}
    b = {r.id: r.s for r in df.repartition(13).select("id", split_flag(F.col("id"), 42).alias("s")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / len(a))
    u = df.select(key_uniform(F.col("id"), "sample", 42).alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0 <= u[0] and u[1] < 1


def test_rebalance_counts(spark):
    df = _frame(spark)
    pos = df.where("y = 'Yes'").count()
    neg = df.count() - pos
    f = BalanceFactors.from_counts(pos, neg, SPEC)
    out = rebalance(df, SPEC, f)
    minority_n = min(pos, neg)
    assert out.count() == f.copies * minority_n + max(pos, neg)
    only = BalanceFactors.from_counts(0, 10, SPEC)
    try:
        only.require_both_classes()
        raise AssertionError("one class must fail")
    except ValueError:
        pass


def test_level_index_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "g string")
    rows = sorted((r.level_index, r.category) for r in level_index(df, ["g"]).collect())
    assert rows == [(0, "c"), (1, "a"), (2, "b")]


def test_logistic_fit_is_the_maximum(spark):
    df = _frame(spark, 600)
    enc = Encoding.fit(df, ["g"], ["x"])
    fitted = fit_logistic(df, enc, SPEC)
    feats = np.array([r.f for r in df.select(enc.features().alias("f")).collect()])
    y = np.array([r.y == "Yes" for r in df.collect()], dtype=float)
    coef = np.array([w for kind, f, c, w, lo, rng in fitted.rows
                     if kind == "level" and c != enc.levels["g"][-1]] +
                    [w for kind, f, c, w, lo, rng in fitted.rows if kind == "numeric"])
    b0 = fitted.rows[0][3]
    p = 1 / (1 + np.exp(-(b0 + feats @ coef)))
    grad = np.concatenate([[np.sum(y - p)], feats.T @ (y - p)]) / len(y)
    assert np.max(np.abs(grad)) < 1e-5
    card = fitted.scorecard()
    scored = df.select(card.z().alias("z")).collect()
    assert abs(scored[0].z - (b0 + feats[0] @ coef)) < 1e-9


def test_equalize_balances_classes(spark):
    from outcomelab.operators.sampling import rebalance_equalize
    df = _frame(spark, 2000)
    pos = df.where("y = 'Yes'").count()
    out = rebalance_equalize(df, SPEC, pos, 2000 - pos)
    n_pos = out.where("y = 'Yes'").count()
    total = out.count()
    assert abs(total - 2000) < 150
    assert abs(n_pos / total - 0.5) < 0.05


def test_correlation_pairwise_and_constant(spark):
    rows = [(1.0, 2.0, 27.13, None), (2.0, 1.0, 27.13, 4.0), (3.0, 7.0, 27.13, 1.0), (4.0, None, 27.13, 0.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.feature_a, r.feature_b): r.r for r in P.correlation(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert got[("c", "c")] is None and got[("a", "c")] is None
    assert got[("a", "a")] == 1.0 and got[("a", "b")] == got[("b", "a")]
    ab = np.corrcoef([1.0, 2.0, 3.0], [2.0, 1.0, 7.0])[0, 1]
    assert abs(got[("a", "b")] - ab) < 1e-12
    ad = np.corrcoef([2.0, 3.0, 4.0], [4.0, 1.0, 0.5])[0, 1]
    assert abs(got[("a", "d")] - ad) < 1e-12


def test_rebalanced_rows_come_once_with_their_copies(spark):
    rows = [(str(i), "Yes" if i % 10 == 0 else "No") for i in range(400)] + [("401", None)]
    df = spark.createDataFrame(rows, "id string, y string")
    factors = balance_factors(df, SPEC)
    once = rebalance_weighted(df, SPEC, factors, "copies").collect()
    copies = Counter(r[0] for r in rebalance(df, SPEC, factors).collect())
    assert len(once) == len(copies) == 400 and {r[0]: r["copies"] for r in once} == copies
