"""Scoring by packed scorecards, at any number of them, and the exact AUC."""

import datetime

from pyspark.sql import functions as F

from outcomelab.operators.scoring import Scorecard, pack_scorecards, score, terms_of, with_terms

T = [datetime.datetime(2026, 1, day) for day in range(1, 9)]
CARDS = "model_name string, version int, published_at timestamp, kind string, feature string, category string, weight double, min_value double, value_range double"


def _card(name, version, at, base, slope=2.0, low=1.0, extent=4.0):
    return [(name, version, at, "intercept", None, None, base, None, None),
            (name, version, at, "numeric", "x", None, slope, low, extent),
            (name, version, at, "level", "g", "a", 0.5, None, None), (name, version, at, "level", "g", "b", 0.0, None, None)]


def test_versions_latest_and_as_of(spark):
    # version 3 came out before version 2
    rows = _card("m", 1, T[1], 1.0) + _card("m", 3, T[3], 3.0) + _card("m", 2, T[5], 2.0) + _card("n", 1, T[4], 9.0)
    packed = pack_scorecards(spark.createDataFrame(rows + rows[:2], CARDS), ["g", "h"], ["x", "y"])
    asks = spark.createDataFrame([(i, m, T[i]) for i in range(8) for m in ("m", "n", "none")], "i int, model string, at timestamp")
    last = with_terms(asks, terms_of(packed), F.col("model")).collect()
    assert {(r.model, r.version, r._known) for r in last} == {("m", 3, True), ("n", 1, True), ("none", None, False)}
    then = {(r.model, r.i): r.version for r in with_terms(asks, terms_of(packed, True), F.col("model"), F.col("at")).collect()}
    assert [then["m", i] for i in range(8)] == [None, 1, 1, 3, 3, 3, 3, 3]
    assert [then["n", i] for i in range(8)] == [None] * 4 + [1] * 4 and len(then) == 24


def test_scores_of_odd_records_and_scorecards(spark):
    cards = (_card("m", 1, T[0], 1.0) + _card("constant", 1, T[0], 1.0, 4.0, 7.0, 0.0) + _card("partial", 1, T[0], 1.0, low=None)
             + _card("foreign", 1, T[0], 1.0) + [("foreign", 1, T[0], "level", "other", "a", 1.0, None, None)])
    terms = terms_of(pack_scorecards(spark.createDataFrame(cards, CARDS), ["g", "h"], ["x", "y"]))
    rows = spark.createDataFrame([(m, x, g) for m in ("m", "constant", "partial", "foreign") for x, g in [(3.0, "a"), (9.0, "b"), (None, "a"), (3.0, "c"), (3.0, None)]],
                                 "m string, x double, g string").withColumns({"h": F.lit("any"), "y": F.lit(1.0)})
    got = {(r.m, r.x, r.g): r.z for r in with_terms(rows, terms, F.col("m")).withColumn(
        "z", score(F.col("weights"), ["g", "h"], ["x", "y"])).collect()}
    assert {k: z for k, z in got.items() if z is not None} == {
        ("m", 3.0, "a"): 2.5, ("m", 9.0, "b"): 5.0, ("constant", 3.0, "a"): 3.5, ("constant", 9.0, "b"): 3.0}
    assert len(got) == 20


def test_more_than_fifty_thousand_scorecard_rows(spark):
    k = F.col("k")
    many = spark.range(20_000).select("id", F.explode(F.array(*map(F.lit, range(4)))).alias("k")).select(
        F.concat(F.lit("m"), "id").alias("model_name"), F.lit(1).alias("version"), F.lit(T[0]).alias("published_at"),
        F.when(k == 0, "intercept").otherwise("level").alias("kind"), F.when(k > 0, "g").alias("feature"),
        F.when(k == 1, "a").when(k == 2, "b").when(k == 3, "c").alias("category"),
        F.when(k == 0, F.col("id").cast("double")).otherwise(k / 4).alias("weight"),
        F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("value_range"))
    assert many.count() == 80_000
    rows = spark.range(40_000).select("id", F.concat(F.lit("m"), F.col("id") % 20_000).alias("m"), F.lit("a").alias("g"))
    scored = with_terms(rows, terms_of(pack_scorecards(many, ["g"], [])), F.col("m")).select("id", score(F.col("weights"), ["g"], []).alias("z"))
    assert scored.count() == 40_000 and scored.where("z = id % 20000 + 0.25").count() == 40_000


def test_constant_numeric_column_scores(spark):
    card = Scorecard(1.0, [("x", 4.0, 7.0, 0.0)])
    assert [r[0] for r in spark.sql("SELECT 7D AS x UNION ALL SELECT NULL").select(card.z()).collect()] == [3.0, None]


def test_auc_over_many_distinct_scores(spark):
    from pyspark.sql import functions as F
    from outcomelab.operators.evaluation import auc
    rows = spark.range(1_000_000, numPartitions=8).select(
        F.lit(1).alias("g"), ((F.col("id") * 7919) % 1_000_003).cast("double").alias("p"),
        (F.col("id") % 7 == 0).alias("yes"))
    got = auc(rows, ["g"], "p", F.col("yes")).first().auc
    table = rows.toPandas()
    ranks, n = table["p"].rank()[table["yes"]].sum(), int(table["yes"].sum())
    assert abs(got - (ranks - n * (n + 1) / 2) / (n * (len(table) - n))) < 1e-9


def test_few_scorecards_move_no_records(spark):
    """Otherwise one task gets all records that name the same model."""
    cards = spark.createDataFrame(_card("m", 1, T[0], 1.0), CARDS)
    asks = spark.range(10).selectExpr("id", "if(id < 9, 'm', 'n') AS model", "timestamp'2026-02-01' AS at")
    for as_of in (False, True):
        joined = with_terms(asks, terms_of(pack_scorecards(cards, ["g"], ["x"]), as_of), F.col("model"),
                            F.col("at") if as_of else None)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        assert {r.version for r in joined.collect()} == {1, None}
