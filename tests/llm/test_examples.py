"""Fill-in-middle examples, importance resampling and language identification."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from outcomelab.llm import infill, language, resampling

ODD = ["", None, "\U0001f642", "aé" * 50, "日本語 text, Ünï <", "a <P> b", "x\ny  z" * 30, "q" * 5000]


@pytest.fixture
def odd_docs(spark):
    """Made-up texts with clashing extra columns, a row twice and one without an id."""
    rows = [(i, t, "mine") for i, t in enumerate(ODD * 6)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id é", None)], "doc_id int, text string, n string")


def test_places_convert_both_ways():
    text = "añ日本\U0001f642z" * 3 + "plain"
    wide = infill.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        at = len(text[:i].encode())
        assert (wide.bytes(i), wide.characters(at)) == (at, i)


@pytest.mark.parametrize("words", [True, False])
def test_infill_examples(odd_docs, texts, spark, words):
    given = odd_docs.unionByName(spark.createDataFrame([(1000 + i, t, "") for i, t in texts], odd_docs.schema))
    made = infill.fill_in_middle(given, words=words)
    rows = made.select("*", infill.restore(F.col("output"), F.col("form")).alias("back")).collect()
    known = {i: t or "" for i, t in enumerate(ODD * 6)} | {1000 + i: t or "" for i, t in texts} | {None: "no id é"}
    assert len(rows) == len(known) + 1
    for r in rows:
        text = known[r.doc_id]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if words else list(text)
        draws = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, two, three, four = (int(draws[k:k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or "<P>" in text or three % 100 >= 90:
            want = (len(units), "plain", None, None, text)
        elif four % 100 < 20:
            want = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(r)[1:] == (*want, text)
    assert infill.fill_in_middle(odd_docs.where("false")).count() == 0


def test_marks_that_overlap_are_refused(odd_docs):
    for marks in (("aba", "x", "y"), ("<a>", "<a", "y"), ("xy", "yz", "q")):
        with pytest.raises(ValueError):
            infill.fill_in_middle(odd_docs, marks=marks)


def _ngrams(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [crc32(" ".join(words[i:i + k]).encode()) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_ngrams_of_any_piece(monkeypatch, piece):
    monkeypatch.setattr(resampling, "_PIECE", piece)
    for text in ["", "  ", "One", "a b", "Ünï-Code ABC 12\x7fx", "w x y z " * 9, "long" * 20 + " end"]:
        parts = list(resampling.ngrams(text.encode()))
        assert sum(n for n, _ in parts) == _ngrams(text)[0]
        assert Counter(x for _, found in parts for x in found) == Counter(_ngrams(text)[1])


def test_resampling(odd_docs, docs, texts, spark):
    target = spark.createDataFrame([(texts[0][1],), (None,), ("w1 w2 w3",)], "text string")
    every = dict(texts) | {None: "no id here"}
    given = [r[0] for r in docs.select("doc_id").collect()]
    buckets = lambda ts: Counter(x % 10000 for t in ts for x in _ngrams(t)[1])
    source, wanted = buckets(every[i] for i in given), buckets([texts[0][1], "w1 w2 w3"])
    every_source, every_target = sum(source.values()), sum(wanted.values())
    scores = []
    for i in given:
        words, found = _ngrams(every[i])
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (every_source + 10000) / ((source[b] + 1) * (every_target + 10000))))
                     for b in (x % 10000 for x in found))
        share = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scores.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((share + 0.5) / 2 ** 32))), words))
    drawn = sorted((-s, i) for i, _, _, s, words in scores if words >= 20)
    drawn = drawn[:30 * len(drawn) // 100]
    got = resampling.resample(docs, target, percent=30).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(s[:4] for s in scores)
    assert sorted((r["rank"], r.doc_id) for r in got if r["rank"]) == [(k + 1, i) for k, (_, i) in enumerate(drawn)]
    assert resampling.resample(docs.where("false"), target).count() == 0
    assert resampling.resample(odd_docs, target.where("false")).count() == odd_docs.count()


def test_language_of_held_out_texts(spark):
    # Made-up languages: each prefers its own syllables, and shares some with the others.
    rnd = random.Random(2)
    shared = ["la", "ti", "no"]
    syllables = {"aa": ["ber", "schu", "gen"], "bb": ["eau", "que", "ée"], "cc": ["при", "вет", "мир"]}
    say = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang] * 2 + shared, k=rnd.randrange(1, 4))) for _ in range(n))
    rows = [(i, say(lang, rnd.randrange(4, 60)), lang) for i in range(600) for lang in [("aa", "bb", "cc")[i % 3]]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 %", "cc"), (903, say("cc", 30), None), (None, say("aa", 30), "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string").withColumn("score", F.lit("mine"))
    taught = docs.where(~language.held_out(F.col("doc_id")))
    known = language.learn(taught)
    assert known[0] == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in language.identify(docs, *known).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    out = [i for i, _, _ in rows if crc32(str(i).encode()) % 4 == 2]
    assert len(out) > 100 and np.mean([got[i].lang_pred == rows[i][2] for i in out]) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "cc", "aa"]
    nothing = language.learn(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, *nothing).collect()} == {"und"}
    assert language.identify(docs.where("false"), *known).count() == 0


def test_binding_keeps_the_order_of_letters():
    # a text and its letters in reverse have the same letters but other sequences
    one, two = (language.bundle(*language.sequences(t)) for t in ("abcdefgh" * 5, "hgfedcba" * 5))
    assert abs(one @ two) < 0.2 * np.linalg.norm(one) * np.linalg.norm(two)
    found, counts = language.sequences("ab  ab, AB")  # _ab, ab_ three times each, b_a twice
    assert sorted(counts.tolist()) == [2, 3, 3]


def test_sequences_of_any_piece(monkeypatch):
    text = "Some words,  and\nmore -- words é"
    whole = language.sequences(text)
    for piece in (1, 2, 5):
        monkeypatch.setattr(language, "_PIECE", piece)
        assert all((a == b).all() for a, b in zip(whole, language.sequences(text)))
