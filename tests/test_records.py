"""Validation, canonical spelling, latest-write resolution and envelope decoding."""

import math

from pyspark.sql import functions as F

from outcomelab.functions.envelopes import decode_envelope
from outcomelab.operators.dictionary import accepted_canonical, validate
from outcomelab.operators.upsert import upsert_latest, without_keys
from outcomelab.plans.store import load_dictionary
from outcomelab.spec import SURVEY as S

# a made-up survey answer set; tests change single fields of it
BASE = dict(heartdisease="No", bmi=25.0, smoking="No", alcoholdrinking="No", stroke="No", physicalhealth=0.0,
            mentalhealth=0.0, diffwalking="No", sex="Male", agecategory="18-24", race="White", diabetic="No",
            physicalactivity="Yes", genhealth="Good", sleeptime=7.0, asthma="No", kidneydisease="No",
            skincancer="No")


def _rows(spark, records):
    schema = "id string, " + ", ".join(
        f"{c} {'double' if c in S.numeric else 'string'}" for c in S.value_columns) + ", written_at timestamp"
    import datetime
    data = []
    for i, (rid, changes, ts) in enumerate(records):
        r = dict(BASE, **changes)
        data.append((rid, *[r[c] for c in S.value_columns], datetime.datetime(2026, 1, 1) + datetime.timedelta(seconds=ts)))
    return spark.createDataFrame(data, schema)


def test_validation_rules(spark, sf_dir):
    d = load_dictionary(spark, sf_dir)
    df = _rows(spark, [
        ("ok", {"smoking": " yes\t", "genhealth": "VERY GOOD\r\n"}, 0),
        ("nbsp", {"smoking": "Yes "}, 0),             # made-up look-alike: no-break space
        ("cyrillic", {"sex": "Mаle"}, 0),             # made-up look-alike: Cyrillic a
        ("kelvin", {"race": "BlacK"}, 0),             # made-up look-alike: Kelvin sign
        ("nan", {"bmi": float("nan"), "sleeptime": 25.0}, 0),
        ("null", {"heartdisease": None, "stroke": "Unknown"}, 0),
        ("edge", {"sleeptime": 0.0, "bmi": 100.0}, 0),
    ])
    out = {r.id: r for r in validate(df, d, S).collect()}
    assert out["ok"].accepted and out["ok"].errors == []
    assert out["nbsp"].errors == ["smoking:unknown_level"]
    assert out["cyrillic"].errors == ["sex:unknown_level"]
    assert out["kelvin"].errors == ["race:unknown_level"]
    assert out["nan"].errors == ["bmi:missing", "sleeptime:out_of_range"]
    assert out["null"].errors == ["heartdisease:missing", "stroke:unknown_level"]
    assert out["edge"].accepted
    canon = {r.id: r for r in accepted_canonical(df, d, S).collect()}
    assert set(canon) == {"ok", "edge"}
    assert canon["ok"].smoking == "Yes" and canon["ok"].genhealth == "Very good"


def test_latest_write_wins_and_ties(spark):
    df = _rows(spark, [
        ("a", {"bmi": 20.0}, 10), ("a", {"bmi": 30.0}, 5),
        ("b", {"smoking": "No"}, 7), ("b", {"smoking": "Yes"}, 7), ("b", {"smoking": None}, 7),
        ("c", {"bmi": float("nan")}, 3), ("c", {"bmi": 99.0}, 3),
        ("d", {}, 1), ("d", {}, 1),
    ])
    out = {r.id: r for r in upsert_latest(df, "id", "written_at", S.value_columns).collect()}
    assert len(out) == 4
    assert out["a"].bmi == 20.0
    assert out["b"].smoking == "Yes"
    assert math.isnan(out["c"].bmi)
    again = upsert_latest(upsert_latest(df, "id", "written_at", S.value_columns), "id", "written_at", S.value_columns)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out.values()))
    older = df.unionByName(_rows(spark, [("a", {"bmi": 50.0}, 1)]))
    assert {r.id: r.bmi for r in upsert_latest(older, "id", "written_at", S.value_columns).collect()}["a"] == 20.0


def test_envelope_decoding(spark):
    bodies = [
        ('{"id":"input","arguments":{"bmi":25.5,"smoking":"Yes"}}',),
        ('{"arguments":{"smoking":"No","bmi":" 31 "},"id":"input"}',),
        ('{"id":"input","arguments":{"bmi":"NaN","smoking":null}}',),
        ('{"id":"input","arguments":{"bmi":"1e3"}}',),
        ('{"id":"input","arguments":{"bmi',),
        ("null",), ("",), ('{"id":"input"}',),
    ]
    df = spark.createDataFrame(bodies, "body string").withColumn("k", F.monotonically_increasing_id())
    plain = {r.k: r for r in decode_envelope(df, "body", ["k"], ["smoking"], ["bmi"]).collect()}
    rows = [plain[k] for k in sorted(plain)]
    assert [r.parse_ok for r in rows] == [True, True, True, True, False, False, False, False]
    assert rows[0].bmi == 25.5 and rows[0].smoking == "Yes"
    assert rows[1].bmi == 31.0 and rows[1].smoking == "No"
    assert rows[2].bmi is None and rows[2].smoking is None
    assert rows[3].bmi is None
    assert all(r.bmi is None and r.smoking is None for r in rows[4:])
    exp = {r.k: r for r in decode_envelope(df, "body", ["k"], [], ["bmi"], allow_exponent=True).collect()}
    assert exp[sorted(exp)[3]].bmi == 1000.0


def test_left_out_keys_stay_out_of_the_driver(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "id string, n int")
    known = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    left = without_keys(rows, known, "id")
    assert sorted(r.n for r in left.collect()) == [2, 3, 4]
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
