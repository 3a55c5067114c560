"""Operators that compare rows across the corpus, against brute force."""

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from outcomelab.llm import line_dedup, ngram_join, packing, substring_dedup, vector_dedup


def groups(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_similar_sets_share_a_part_and_others_do_not():
    rnd = np.random.default_rng(5)
    for percent in (80, 85):
        starts = ngram_join._size_classes(percent, 2000)

        def parts(s):
            return set(ngram_join._part_names(np.sort(s), np.zeros(len(s), bool), starts, percent).tolist())

        for size in (1, 2, 5, 9, 20, 47, 100, 333, 800, 1500):
            for _ in range(20):
                one = rnd.integers(0, 1 << 64, size, np.uint64)
                lacks = int(rnd.integers(0, size - -(-size * percent // 100) + 1))
                most = 100 * (size - lacks) // percent - size  # what the other may have besides
                two = np.concatenate((one[lacks:], rnd.integers(0, 1 << 64, max(most, 0), np.uint64)))
                assert parts(one) & parts(two)
                if size > 40:  # two n-grams in common by chance
                    other = np.concatenate((one[:2], rnd.integers(0, 1 << 64, size - 2, np.uint64)))
                    assert not parts(one) & parts(other)


def test_similar_documents(docs, texts, no_docs):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(*(w[k:] for k in range(5)))) if len(w) > 4 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = ngram_join.similar_documents(docs).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    kept = ngram_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([i for i in want if want[i] == i] + [None])
    assert ngram_join.keep_first(no_docs).count() == 0


def test_different_texts_under_one_id_stay(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, one), (1, two), (1, one), (2, two), (3, three), (4, one)]
    kept = ngram_join.keep_first(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, one), (1, two), (3, three)]


def test_repeated_word_sequences(docs, texts, no_docs):
    seen, want = set(), {}
    for i, t in texts:
        w, gone = (t or "").encode().split(), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = substring_dedup.remove_repeats(docs).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got if r.doc_id is not None} == want
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_copied_texts_keep_nothing_but_short_ones(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(5, one), (2, one), (2, one), (3, "a few words"), (4, "a few words"), (6, two), (6, two + " " + one), (7, None)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    kept = sorted((r.doc_id, r.n_words, r.n_removed) for r in got if r.doc_id != 6)
    assert kept == [(2, 30, 0), (2, 30, 0), (3, 3, 0), (4, 3, 0), (5, 30, 30), (7, 0, 0)]
    # Of two texts under one id, either may count as the earlier one; what both hold stays once.
    versions = [r.text for r in got if r.doc_id == 6]
    assert sorted(versions) in (sorted([two, ""]), sorted(["", two]))


def test_single_windows_are_compared_only_where_texts_differ(spark, monkeypatch):
    compared, windows = [], substring_dedup._windows

    def counted(found, size):
        compared.append(windows(found, size).count())
        return windows(found, size)

    monkeypatch.setattr(substring_dedup, "_windows", counted)
    text = " ".join(f"w{i}" for i in range(2000))
    rows = [(1, text), (2, text + " more"), (3, "other " + text)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, text), (2, "more"), (3, "other")]
    assert sum(compared) < 100


def test_repeated_lines(docs, texts, no_docs):
    seen, want = set(), {}
    for i, t in texts:
        lines = (t or "").split("\n")
        filled, gone = [k for k, line in enumerate(lines) if line.strip()], set()
        for k in range(len(filled) - 2):
            at = filled[k:k + 3]
            window = tuple(lines[j].strip() for j in at)
            gone |= set(at) if window in seen else set()
            seen.add(window)
        want[i] = None if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = line_dedup.remove_repeated_lines(docs).select("document.doc_id", "text").collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: r.text for r in got if r.doc_id is not None} == want
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_similar_vectors(spark):
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(40, 32))
    points = [(centres[i % 40] + rnd.normal(size=32) * 0.12 * (i % 3)).astype("float32").tolist() for i in range(400)]
    rows = [(i, i % 2, p) for i, p in enumerate(points)]
    odd = [(900, None, points[0]), (901, 1, None), (902, 1, [0.0] * 32), (903, 1, [float("nan")] * 32), (904, 1, [None] * 32), (905, 1, [1.0])]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>")).collect()}
    unit = np.array(points, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    found = sum(got[i].n_links for i in range(400))
    assert all(got[i].n_links <= near[i].sum() for i in range(400)) and found >= 0.97 * near.sum() > 0
    want = groups(range(400), np.argwhere(near).tolist())
    assert np.mean([got[i].component_id == want[i] for i in want]) > 0.97
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)


def test_similar_vectors_in_a_large_noisy_group(spark):
    rnd = np.random.default_rng(6)
    group = rnd.normal(size=64) + rnd.normal(size=(2000, 64)) * 0.24
    alike = rnd.normal(size=16) + rnd.normal(size=(50, 16)) * 0.01
    for points in (np.concatenate((group, rnd.normal(size=(4000, 64)))), alike):
        rows = [(i, 0, p.tolist()) for i, p in enumerate(points)]
        got = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
        unit = points / np.linalg.norm(points, axis=1, keepdims=True)
        links = int((unit @ unit.T >= 0.93).sum()) - len(points)
        assert 0.99 * links <= got.agg({"n_links": "sum"}).first()[0] <= links


def test_packing_round_trip(docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, known = Tokenizer.from_file(path), dict(texts)
    rows = [r for r in packing.pack(docs, path, end_id=2, length=256).collect()]
    filled, by_doc = defaultdict(list), defaultdict(set)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].add((r.start, r.ids))
    for pieces in filled.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist()
    sizes = [sum(n for _, n in filled[s]) for s in range(len(filled))]
    assert set(sizes[:-1]) == {256} and sizes[-1] <= 256
    for i in known:
        ids = np.frombuffer(b"".join(x for _, x in sorted(by_doc[i])), "<u4").tolist()
        assert ids == tokenizer.encode(known[i] or "", add_special_tokens=False).ids + [2] or i == texts[3][0]
    mixed = packing.Schedule(np.array([1000, 5000, 0]), np.array([3.0, 1.0, 1.0]), 100)
    assert np.diff(mixed.spent(0, np.arange(12))).tolist() == [75] * 11  # three quarters, until the queue runs dry
    assert mixed.spent(0, np.array([60]))[0] == 1000 and mixed.spent(1, np.array([60]))[0] == 5000
    assert packing.pack(no_docs, path, end_id=2).count() == 0


def test_packing_encodes_words_with_marks_itself():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read(), end_id=2)
    own, left = words.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            left.extend(texts)
            return own.encode_batch_fast(texts, **options)

    words.tokenizer = Watched()
    texts = ["Thorn### \u00c9tude&&& thorn, (", None, "it's 3\u00d74\n<|endoftext|> " + "a" * 80, "", "thorn### K\u212a e\u0301t"]
    for _ in range(2):
        for text, ids in zip(texts, words.encode(texts), strict=True):
            assert ids.tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 2]
    assert left == ["it's", "3\u00d74", "<|endoftext|>", "a" * 80, "K\u212a", "e\u0301t"]


def test_packing_spreads_every_source(spark, monkeypatch):
    monkeypatch.setattr(packing, "QUEUES", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(100 * s + i, "some words of a text " * 3, f"s{s:02}") for s in range(12) for i in range(40 - s)]
    rows.append((5000, "one long text " * 400, "long"))
    docs, source = spark.createDataFrame(rows, "doc_id long, text string, source string"), {i: s for i, _, s in rows}
    pieces = packing.pack(docs, path, end_id=2, length=64).collect()
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    half, first, total = max(r.sequence_id for r in pieces) / 2, Counter(), Counter()
    for r in pieces:
        total[source[r.doc_id]] += r.length
        first[source[r.doc_id]] += r.length * (r.sequence_id < half)
    assert len(total) == 13 and all(0.4 < first[s] / total[s] < 0.6 for s in total)
    mixed = packing.pack(docs, path, end_id=2, mixture={"s11": 3.0, "s10": 1.0}, length=64).where("sequence_id < 5").collect()
    served = Counter()
    for r in mixed:
        served[source[r.doc_id]] += r.length
    assert sum(served.values()) == 320 and abs(served["s11"] - 240) <= 1 and abs(served["s10"] - 80) <= 1  # whole tokens
