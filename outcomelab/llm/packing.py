"""Packing of documents into token sequences with a controlled mixture of sources.

Documents queue up by source.  Deficit round-robin serves the queues: in each round
a queue earns its target share of one sequence, spends whole tokens, and carries the
fraction left over to the next round.  What a queue has spent after ``r`` rounds is
therefore the whole part of what it has earned, so any task can tell where any token
goes from the queue totals alone, and deficits carry across sequences and partitions
without a task that sees them all.  When a queue runs dry, the others share its part.

Served tokens form one stream, cut into sequences of fixed length without gaps; only
the last one can be short.

Defined cases: a null or empty text is its end token; a null source is a source;
repeated rows are packed one by one; an empty table gives no pieces.  Only the named
columns are read, so others never clash.

Sources with a target weight have a queue each, and so have the largest others, up to
``QUEUES`` in all.  The rest share one queue, in which documents stand by their relative
place in their own source, so that each source spreads evenly over it.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outcomelab.session import materialize, read_table

LENGTH = 4096
QUEUES = 255
#: Stretches of the shared queue that are put in order one by one.
STRETCHES = 4096
#: Characters of texts that a task splits into words at once, about.
AT_ONCE = 4_000_000
#: Bytes of words whose ids a task remembers, about.
REMEMBERED = 4_000_000
#: Bytes of a word that is encoded here; longer ones are rare and would hold up the others.
LONGEST = 64
#: Kinds of UTF-8 bytes: letters that stay one letter when normalised (ASCII and C3 80 to C3 BF, but × and ÷), and marks.
_LETTER, _MARK, _OTHER, _BREAK = range(4)
_KIND, _LOWER = np.full(256, _OTHER), np.arange(256)
_KIND[[10, *b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = [_BREAK] + [_MARK] * 31
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3]] = _LETTER
_KIND[[0x97, 0xB7]] = _OTHER
_LOWER[[*range(65, 91), *range(0x80, 0x9F)]] += 32
_WORD_END = "</w>"
_SLOT_BITS = 20


class Merges:
    """Byte-pair encoding of many words at once: in each round, every word joins its best pair."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        # In the vocabulary, bytes that are no visible Latin-1 character are written as characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        char = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.inner = np.array([vocabulary[char[b]] for b in range(256)])
        self.final = np.array([vocabulary[char[b] + _WORD_END] for b in range(256)])
        self.size = len(vocabulary)
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.joined = np.array([vocabulary[a + b] for a, b in merges])
        # Where a pair stands in the sorted list, by a hash of it; -1 where several pairs share a slot.
        slots, counts = np.unique(self._slot(self.pairs), return_counts=True)
        self.table = np.full(1 << _SLOT_BITS, len(pairs), np.int32)
        self.table[self._slot(self.pairs)] = np.arange(len(pairs))
        self.table[slots[counts > 1]] = -1

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair in the order of merges; the number of merges where it isn't one."""
        found = self.table[self._slot(pairs)]
        shared = np.flatnonzero(found < 0)
        found[shared] = np.searchsorted(self.pairs, pairs[shared])
        np.minimum(found, len(self.pairs) - 1, out=found)
        return np.where(self.pairs[found] == pairs, self.order[found], len(self.pairs))

    def encode(self, text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The ids of the words at these places of the text, each where its first byte stands; -1 elsewhere."""
        found = np.full(len(text), -1)
        if not len(starts):
            return found
        order = np.argsort(starts - stops, kind="stable")  # longest first
        sizes = (stops - starts)[order]
        ends = np.cumsum(sizes)
        heads, count, never = ends - sizes, int(ends[-1]), len(self.pairs)
        place = np.repeat(starts[order] - heads, sizes) + np.arange(count)
        ids = self.inner[text[place]]
        ids[ends - 1] = self.final[text[place[ends - 1]]]
        # Each symbol's neighbours; before the first and after the last one of a word stands none, at ``count``.
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        after[ends - 1], before[heads] = count, count
        ids, stays = np.append(ids, 0), np.ones(count, bool)

        def code(at: np.ndarray) -> np.ndarray:
            """Orders the pairs that begin at these symbols: by rank, then by place."""
            rank = self.rank(ids[at] * self.size + ids[after[at]])
            return np.where(after[at] < count, rank, never) * (count + 1) + at

        codes, none = np.append(code(np.arange(count)), 0), never * (count + 1)
        # A word of n symbols is done after n - 1 rounds, so the words still to look at are always the first ones.
        for live in len(sizes) - np.searchsorted(sizes[::-1], np.arange(2, sizes[0] + 1)):
            best = np.minimum.reduceat(codes[:ends[live - 1]], heads[:live])
            best = best[best < none]
            if not len(best):
                break
            rank, at = np.divmod(best, count + 1)
            gone = after[at]
            ids[at], after[at], stays[gone], codes[gone] = self.joined[rank], after[gone], False, none
            before[after[at]] = at
            codes[at] = code(at)
            left = before[at]
            left = left[left < count]
            codes[left] = code(left)
        found[place[stays]] = ids[:-1][stays]
        return found


class WordIds:
    """Ids of texts, for a tokenizer that cuts them at white space and between letters and marks.

    Words are numbered as they come, and the ids of each are found once.  Number 0 is the end of a text.
    """

    def __init__(self, model: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(model)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        parts = json.loads(model)["model"]
        self.merges, self.end_id = Merges(parts["vocab"], parts["merges"]), end_id
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.held = defaultdict(count(1).__next__, {None: 0}), 0
        self.ids, self.starts, self.stops = np.array([self.end_id], self.kind), np.array([0]), np.array([1])

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text with the end id."""
        if self.held > REMEMBERED:
            self._forget()
        split = [[*(t or "").replace("\n", " ").split(" "), None] for t in texts]
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        self._learn(list(islice(reversed(self.numbers), len(self.numbers) - len(self.starts)))[::-1])
        starts, sizes = self.starts[words], (self.stops - self.starts)[words]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum([len(s) for s in split]) - 1][:-1])

    def _learn(self, words: list[str]) -> None:
        lines = "\n".join(words).encode()
        self.held += len(lines)
        text = np.frombuffer(lines + b"\n", np.uint8)
        stops = np.flatnonzero(text == 10)[:len(words)]
        starts = np.append(0, stops + 1)[:len(words)]
        kind = _KIND[text]
        # Letters with marks after them are two words to the tokenizer; all other mixtures are left to its own code.
        turns = np.flatnonzero((kind[:-1] == _LETTER) & (kind[1:] == _MARK)) + 1
        odd = kind == _OTHER
        odd[1:] |= (kind[:-1] == _MARK) & (kind[1:] == _LETTER)
        odd = np.append(0, np.cumsum(odd))
        plain = (odd[starts] == odd[stops]) & (stops > starts) & (stops - starts <= LONGEST)
        turns = turns[plain[np.searchsorted(starts, turns, "right") - 1]]
        ids = self.merges.encode(_LOWER[text], *(np.sort(np.append(edges[plain], turns)) for edges in (starts, stops)))
        passed = np.append(0, np.cumsum(ids >= 0))
        others = np.flatnonzero(~plain & (stops > starts))
        own = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)]
        begin, end, sizes = passed[starts], passed[stops], np.array([len(i) for i in own], np.int64)
        end[others] = passed[-1] + np.cumsum(sizes)
        begin[others] = end[others] - sizes
        self.starts = np.append(self.starts, begin + len(self.ids))
        self.stops = np.append(self.stops, end + len(self.ids))
        self.ids = np.concatenate([self.ids, ids[ids >= 0], *own]).astype(self.kind)


@lru_cache(2)
def _loaded(model: str, end_id: int) -> WordIds:
    return WordIds(model, end_id)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, queues: dict[str | None, int]) -> DataFrame:
    """Ids of each document with its queue, the partition, and the queue's tokens before it in that partition."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _loaded(model, end_id)
        width = np.dtype(words.kind).itemsize
        part, served = TaskContext.get().partitionId(), [0] * (len(queues) + 1)
        for batch in batches:
            read = np.cumsum([len(t or "") for t in batch["text"]])
            for _, rows in batch.groupby(read // AT_ONCE):
                ids = words.encode(rows["text"])
                queue = [queues.get(s, len(queues)) for s in rows["source"]]
                before = []
                for q, i in zip(queue, ids):
                    before.append(served[q])
                    served[q] += len(i)
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "source": rows["source"].to_numpy(),
                                    "part": part, "queue": queue, "before": before,
                                    "n_tokens": [len(i) for i in ids], "width": width,
                                    "ids": [i.tobytes() for i in ids]})

    columns = docs.select("doc_id", "text", "source")
    kind = {c: columns.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    return columns.mapInPandas(run, f"doc_id {kind['doc_id']}, source {kind['source']}, part int, queue int, "
                                    "before long, n_tokens long, width int, ids binary")


def _spread_evenly(shared: DataFrame) -> DataFrame:
    """``part, before, start``: where documents of several sources lie in the queue that they share.

    A source's documents are as far apart as their sizes ask for; a hash of its name shifts them,
    so that sources with a single document don't all meet in one place.
    """
    own, earlier = Window.partitionBy("source"), (Window.unboundedPreceding, -1)
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    passed = F.coalesce(F.sum("n_tokens").over(own.orderBy("part", "before").rowsBetween(*earlier)), F.lit(0))
    ranked = shared.select("part", "before", "n_tokens", (
        (passed + shift * F.col("n_tokens")) / F.sum("n_tokens").over(own)).alias("place"))
    ranked = materialize(ranked.withColumn("stretch", F.floor(F.col("place") * STRETCHES)), "shared-queue")
    begins = ranked.groupBy("stretch").agg(F.sum("n_tokens").alias("n")).select("stretch", F.coalesce(
        F.sum("n").over(Window.orderBy("stretch").rowsBetween(*earlier)), F.lit(0)).alias("begin"))  # STRETCHES rows at most
    within = F.sum("n_tokens").over(Window.partitionBy("stretch").orderBy("place", "part", "before").rowsBetween(*earlier))
    return ranked.withColumn("within", F.coalesce(within, F.lit(0))).join(begins, "stretch").select(
        "part", "before", (F.col("begin") + F.col("within")).alias("start"))


def _own_queues(docs: DataFrame, mixture: dict[str, float] | None) -> list[str | None]:
    """The sources that have a queue each: those with a target weight, then the others with the most text."""
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    largest = docs.groupBy("source").agg(size.alias("size")).orderBy(F.desc("size"), "source").limit(QUEUES).collect()
    named = list(mixture or {})
    others = [row["source"] for row in largest if row["source"] not in named]
    return named + others[:max(0, QUEUES - len(named))]


@dataclass
class Schedule:
    """Deficit round-robin over queues with these token totals and target weights.

    ``served`` are the numbers of tokens after which some queue runs dry, and ``earned``
    what each queue has had by then; in between, queues earn in proportion to their weights.
    """

    totals: np.ndarray
    weights: np.ndarray
    length: int

    def __post_init__(self):
        rest, weights = self.totals.astype(float), self.weights.astype(float)
        served, earned = [0.0], [np.zeros(len(rest))]
        while (rest > 0).any():
            live = np.where(rest > 0, weights, 0.0)
            if not live.any():
                live = (rest > 0).astype(float)
            time = np.min(rest[live > 0] / live[live > 0])
            dry = (live > 0) & (rest <= live * time * (1 + 1e-12))
            rest = np.where(dry, 0.0, rest - live * time)
            earned.append(np.where(rest > 0, self.totals - rest, np.where(self.totals > 0, self.totals, 0)))
            served.append(earned[-1].sum())
        self.served, self.earned = np.array(served), np.array(earned).T

    def spent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a queue has spent before each of the rounds."""
        return np.floor(np.interp(rounds * float(self.length), self.served, self.earned[queue])).astype(np.int64)

    def round_of(self, queue: int, tokens: np.ndarray) -> np.ndarray:
        """The round in which a queue spends each of these tokens."""
        rounds = (np.interp(tokens, self.earned[queue], self.served) // self.length).astype(np.int64)
        while (high := self.spent(queue, rounds) > tokens).any():
            rounds -= high
        while (low := self.spent(queue, rounds + 1) <= tokens).any():
            rounds += low
        return rounds

    def place(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Where in the whole stream a queue's part of a round begins."""
        each, at = np.unique(rounds, return_inverse=True)
        begins = np.zeros(len(rounds), np.int64)
        for q in range(len(self.totals)):
            now, after = self.spent(q, each)[at], self.spent(q, each + 1)[at]
            begins += np.where(q < queue, after, now)
        return begins


def _cut(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each inclusive range, its row number and members."""
    sizes = end - begin + 1
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pieces_of(schedule: Schedule, queue: np.ndarray, start: np.ndarray, size: np.ndarray) -> pd.DataFrame:
    """Pieces of documents that lie at ``start`` in their queue: row, start, length, sequence_id, offset."""
    first, last = np.zeros(len(queue), np.int64), np.zeros(len(queue), np.int64)
    for q in np.unique(queue):
        own = queue == q
        first[own], last[own] = schedule.round_of(q, start[own]), schedule.round_of(q, (start + size)[own] - 1)
    row, rounds = _cut(first, last)
    low, high = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    for q in np.unique(queue):
        own = queue[row] == q
        low[own], high[own] = schedule.spent(q, rounds[own]), schedule.spent(q, rounds[own] + 1)
    place = schedule.place(queue[row], rounds) - low
    low, high = np.maximum(low, start[row]), np.minimum(high, (start + size)[row])
    some = high > low
    row, low, high, place = row[some], low[some], high[some], place[some]
    part, sequence = _cut((place + low) // schedule.length, (place + high - 1) // schedule.length)
    row, low, high, place = row[part], low[part], high[part], place[part]
    begin = np.maximum(place + low, sequence * schedule.length)
    end = np.minimum(place + high, (sequence + 1) * schedule.length)
    return pd.DataFrame({"row": row, "start": begin - place - start[row], "length": end - begin,
                         "sequence_id": sequence, "offset": begin - sequence * schedule.length})


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, mixture: dict[str, float] | None = None,
         length: int = LENGTH) -> DataFrame:
    """Pieces of documents in sequences: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``mixture`` gives target weights by source (others weigh 0 and come last); without it,
    every sequence has the proportions of the whole corpus.  ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    sources = _own_queues(docs, mixture)
    tokens = materialize(tokenize(docs, tokenizer_path, end_id, {s: i for i, s in enumerate(sources)}), "tokens")

    counts = tokens.groupBy("part", "queue").agg(F.sum("n_tokens").alias("n"))
    carried = materialize(counts.withColumn("carried", F.coalesce(F.sum("n").over(
        Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))), "carried")
    totals = np.zeros(len(sources) + 1, np.int64)
    for row in carried.groupBy("queue").agg(F.sum("n").alias("n")).collect():  # one row for each queue
        totals[row["queue"]] = row["n"]
    weights = totals if mixture is None else np.array([*(mixture.get(s, 0.0) for s in sources), 0.0])
    schedule = Schedule(totals, weights, length)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.iloc[at:at + 512].reset_index(drop=True)
                found = pieces_of(schedule, rows["queue"].to_numpy(), rows["start"].to_numpy(), rows["n_tokens"].to_numpy())
                ids = [np.frombuffer(i, f"<u{w}").astype("<u4") for i, w in zip(rows["ids"], rows["width"])]
                own = found["row"].to_numpy()
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy()[own], "start": found["start"], "length": found["length"],
                    "doc_tokens": rows["n_tokens"].to_numpy()[own], "sequence_id": found["sequence_id"],
                    "offset": found["offset"],
                    "ids": [ids[r][s:s + n].tobytes() for r, s, n in zip(own, found["start"], found["length"])]})

    placed = tokens.join(carried.drop("n"), ["part", "queue"]).withColumn("start", F.col("before") + F.col("carried"))
    columns = ["doc_id", "queue", "start", "n_tokens", "width", "ids"]
    if totals[-1]:
        shared = tokens.where(F.col("queue") == len(sources))
        placed = placed.where(F.col("queue") < len(sources)).select(columns).unionByName(
            shared.join(_spread_evenly(shared), ["part", "before"]).select(columns))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.select(columns).mapInPandas(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
