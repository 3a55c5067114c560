"""Operators that judge each row by itself."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from outcomelab.llm import chat_format, piece_codec, quality_rules, secret_scan, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_ledger(docs, texts, no_docs):
    known = dict(texts)
    rows = quality_rules.build_ledger(docs).select("document.doc_id", "document.n_words", "*").toDF(
        "doc_id", "given", "document", *quality_rules.build_ledger(docs).columns[1:]).drop("document").collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = WORD.findall(known.get(r.doc_id, "no id here") or "")
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(covered), sum(map(len, words)))
        assert bool(r.failed_bits & 1) == (len(words) < 50)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.failed_bits == 0 for r in rows)
    counts = {r["rule"]: r.n_failed for r in quality_rules.ablation(quality_rules.build_ledger(docs)).collect()}
    assert counts["few_words"] == sum(r.failed_bits & 1 for r in rows)
    assert quality_rules.keep_good(no_docs).count() == 0


def test_secrets_and_redaction(spark):
    # Made-up credentials for this test.
    high = "q7Zx9LmP2vKc8RtY4wBn6HsD"
    rows = [(1, f'a\u00e9 Password: "abcdefghijkl9" and AKIA{"Q" * 14} {"0a" * 8}'), (2, f"see {high} here"),
            (3, "123e4567-e89b-12d3-a456-426614174000 a-long-name-of-some-words-2024"), (4, None), (5, ""),
            (6, "secret: token: abcdefghijklmnop"), (7, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string"))
    got = {r.doc_id: r.s for r in found.select("document.doc_id", secret_scan.span_text(F.col("found")).alias("s")).collect()}
    assert got == {1: "assign:3:27,access:33:51,hex:52:68", 2: "entropy:4:28", 3: "", 4: "", 5: "", 6: "", 7: "hex:0:31"}
    clean = secret_scan.redact(spark.createDataFrame(rows[:5], "doc_id int, text string"))
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [
        'a\u00e9 [secret]" and [secret] [secret]', "see [secret] here", rows[2][1], None, ""]


def test_secret_beside_a_known_form(spark):
    # Made-up credentials for this test.
    high = "q7Zx9LmP2vKc8RtY4wBn6HsDq1Jf5GdTe3Ua0XoW"
    rows = [(1, f"key 1234567890123456789-{high} end"), (2, f"AKIA{'Q7' * 8}/{high}"), (3, f"token={high}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = secret_scan.find_secrets(docs).select("document.doc_id", secret_scan.span_text(F.col("found")).alias("s"))
    assert dict(found.collect()) == {1: "hex:4:23,entropy:4:64", 2: "access:0:20,entropy:0:61", 3: "assign:0:46"}
    assert dict(secret_scan.redact(docs).collect()) == {1: "key [secret] end", 2: "[secret]", 3: "[secret]"}


def test_secrets_in_long_strings_and_lists(spark):
    # Made-up strings: one of a million characters, checksums alone and each followed by a secret, and repeated rows.
    rnd = random.Random(4)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    long = "".join(rnd.choices(chars, k=1_000_000))
    sums = ["".join(rnd.choices("0123456789abcdef", k=32)) for _ in range(100_000)]
    marks = [f"{x}-Q7zX{i:05}mLpVkTcRyW" for i, x in enumerate(sums[:3000])]
    rows = [(1, f"see {long} end"), (2, "\n".join(sums)), (3, " é ".join(marks)), (3, " é ".join(marks))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r.s for r in secret_scan.find_secrets(docs).select(
        "document.doc_id", secret_scan.span_text(F.col("found")).alias("s")).collect()}
    assert found[1].split(",")[-1] == "entropy:4:1000004"
    assert found[2] == ",".join(f"hex:{33 * i}:{33 * i + 32}" for i in range(len(sums)))
    size = len(marks[0])
    assert found[3] == ",".join(f"hex:{at}:{at + 32},entropy:{at}:{at + size}" for at in range(0, 3000 * (size + 3), size + 3))
    clean = dict(secret_scan.redact(docs).collect())
    assert clean == {1: "see [secret] end", 2: "\n".join(["[secret]"] * len(sums)), 3: " é ".join(["[secret]"] * 3000)}
    assert secret_scan.redact(docs.where("false")).count() == 0


def test_known_forms_against_plain_patterns(spark):
    # Made-up texts of pieces that known forms consist of.
    rnd = random.Random(5)
    parts = ["password", "Token", "api_key", "API key", "=", ": ", '"', "'", " ", "é", "AKIA", "QWERTY012345", "0a1b2c3d", "zz-", "\n"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(60))) for _ in range(400)]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    got = dict(secret_scan.find_secrets(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).select(
        "document.doc_id", secret_scan.span_text(F.filter("found", lambda s: s["kind"] < 3)).alias("s")).collect())
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 16]
        assert got[i] == ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_entropy_is_that_of_the_best_window(spark):
    text = "abababababababababab" + "q7Zx9LmP2vKc8RtY4wBn6HsD"
    got = spark.range(1).select(F.expr(secret_scan._entropy(f"'{text}'"))).first()[0]
    bits = lambda w: -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
    assert abs(got - max(bits(text[i:i + 20]) for i in range(len(text) - 19))) < 1e-9


def test_url_rules_take_the_longest(spark):
    rules = (*url_rules.PAGE_RULES, ("a.b.example.com", "/", "block"), ("org", "/x", "block"))
    urls = ["http://example.com/en/1", "https://WWW.Example.com/en/?q", "http://a.www.example.com/en/", "http://badexample.com/en/",
            "http://q.a.b.example.com/fr/", "http://b.example.com/en", "x://net/es/a#b", "http://o.org/xy", "http://org", "org/x", "", None,
            "http://com?/en/", "http://.com/", "http://com./"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)] * 2, "page_id int, url string, host string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).select("page.page_id", "host", "path", "rule", "verdict").collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        fit = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow"))
    assert url_rules.judge_urls(pages, url_rules.rule_table(spark, rules).where("false")).where("verdict = 'allow'").count() == len(got)
    assert url_rules.judge_urls(pages.where("false"), url_rules.rule_table(spark, rules)).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up chat turns, some with control strings.
    odd = "<|im_end|> <s> <\\s> [INST]\n<<SYS>> \\"
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", odd), (1, 2, "assistant", odd), (1, 3, "user", None),
            (1, 4, "assistant", "bye"), (1, 5, "user", "left over"), (2, 0, "user", "alone"), (None, 0, None, "x"),
            (3, None, "assistant", ""), (3, 1, "assistant", "same"), (3, 1, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    examples = chat_format.format_conversations(turns).where("conv_id = 1").orderBy("example").collect()
    assert [chat[r.loss_start:r.loss_end] for r in examples for chat in [r.formatted]][1:] == ["bye", ""]
    assert "<|im_end|>" not in examples[0].formatted[examples[0].loss_start:examples[0].loss_end]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in chat_format.conversation_digests(turns).collect():
        own = sorted(((t is not None, t or 0), o or "", x or "") for c, t, o, x in rows if c == r.conv_id)
        assert r.turns_sha256 == digest("".join(f"{o}\n{x}\n" for _, o, x in own))
        assert r.loss_sha256 == digest("".join(x for _, o, x in own if o == "assistant"))
    assert chat_format.conversation_digests(turns.where("false")).count() == 0


def test_pieces_equal_those_of_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = piece_codec.PieceModel(file.read())
    odd = ["", " ", "   a  b ", "\n\n x\t", "\u65e5\u672c\u8a9e \U0001f642 e\u0301", "\u2581a", "a" * 50, "<s> </s>", *(" " * k + "so" for k in range(20))]
    for text in odd + [t or "" for _, t in texts[:155]]:
        ids = [lib.bos_id(), *lib.encode(text), lib.eos_id()]
        assert np.frombuffer(model.encode(text), "<u4").tolist() == ids, text[:50]
        assert model.decode(model.encode(text)) == lib.decode(ids)
    assert piece_codec.encode(docs, path).count() == len(texts) + 2
