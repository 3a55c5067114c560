"""SentencePiece BPE encoding by prefix table, and decoding.

A sequence of pieces is the BPE encoding of its text exactly when each pair of
neighbours is (they are *compatible*).  So every prefix of a text has one last
piece: of the pieces that end there, found by an automaton, the one compatible with
the last piece of the prefix before it.  The table of last pieces is filled from
left to right in one pass, and the ids are read off backwards.

Two pieces are compatible unless their parts merge across the border.  That is found by
taking both apart in the reverse order of their merges: at each step, the two parts that
touch must not form a piece that would have been merged before these parts grew.

No piece has a space mark after another character, so a text falls into segments
(space marks with the word after them).  Encoded segments are remembered, but for long
ones, and the memory is emptied when it reaches a fixed size.

Defined cases: a null text is encoded as an empty one (begin and end ids only);
characters without a piece become byte pieces; a null id is kept; repeated rows are
encoded one by one.  Only the named columns are read, so others never clash.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import read_table

SPACE = "▁"
#: Segments that a task remembers, and characters that these have at most.
REMEMBERED, LONG = 1 << 18, 64
_START, _UNKNOWN = -1, -2


class PieceModel(dict):
    """A BPE model with byte fallback.  As a dict it holds the ids of encoded segments, as little-endian bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(lib.get_piece_size()) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        self.pieces = {lib.id_to_piece(i): i for i in range(lib.get_piece_size()) if i not in special}
        self.scores = {p: lib.get_score(i) for p, i in self.pieces.items()}
        self.written = [b""] * lib.get_piece_size()
        for piece, i in self.pieces.items():
            self.written[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.ends = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.ends.add_word(piece, (i, len(piece)))
        self.ends.make_automaton()
        self.names = {i: piece for piece, i in self.pieces.items()}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("a piece has a space mark after another character; texts can't be cut into words")
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.pieces))
        self.segments = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else ""))
        self.neighbours = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}

    def split(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that were merged last into this one; none for a character, or where BPE doesn't arrive at it.

        This is BPE by its definition, for one short text: join the best pair, leftmost first.
        """
        if piece not in self.parts:
            parts, last = list(self.names[piece]), None
            while len(parts) > 1:
                joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(joined)
                if best == -np.inf:
                    break
                at = joined.index(best)
                last = parts[at], parts[at + 1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.parts[piece] = tuple(map(self.pieces.get, last)) if last and len(parts) == 1 else None
        return self.parts[piece]

    def whole(self, piece: int) -> bool:
        """Whether BPE encodes the text of a piece as this piece."""
        return len(self.names[piece]) == 1 or self.split(piece) is not None

    def fits(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces, or the first piece after no other, are the encoding of their text."""
        pair = left, right
        if pair not in self.compatible:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            self.compatible[pair] = self.whole(right) and (left < 0 or self.whole(left) and self._stay_apart(left, right))
        return self.compatible[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        names, scores = self.names, self.scores
        grown_left = grown_right = -np.inf  # the scores of the merges that ended the parts at the border
        while True:
            joined = scores.get(names[left] + names[right])
            if joined is not None and joined > grown_left and joined >= grown_right:
                return False
            one, two = self.split(left), self.split(right)
            if one is None and two is None:
                return True
            # The later merge has the lower score; of equal ones, the right.
            if two is None or one is not None and scores[names[left]] < scores[names[right]]:
                grown_left, left = scores[names[left]], one[1]
            else:
                grown_right, right = scores[names[right]], two[0]

    def __missing__(self, segment: str) -> bytes:
        # Where no piece joins the last two characters, as with many final marks, each side has its own encoding.
        cut = len(segment) - (len(segment) > 1 and segment[-2:] not in self.neighbours)
        found = self._by_prefix(segment) if cut == len(segment) else self[segment[:cut]] + self[segment[cut:]]
        if len(segment) <= LONG:
            if len(self) >= REMEMBERED:
                self.clear()
            self[segment] = found
        return found

    def _by_prefix(self, segment: str) -> bytes:
        last: list[int | None] = [None] * (len(segment) + 1)
        last[0] = _START
        compatible = self.compatible
        for end, (piece, size) in self.ends.iter(segment):
            end += 1
            if last[end] is not None:
                continue
            start = end - size
            before = last[start]
            if before is None:  # characters without a piece stand for themselves
                gap = start
                while last[gap] is None:
                    last[gap] = _UNKNOWN
                    gap -= 1
                before = _UNKNOWN
            good = compatible.get((before, piece))
            if good is None:
                good = self.fits(before, piece)
            if good:
                last[end] = piece
        ids: list[int] = []
        at = len(segment)
        while at:
            piece = last[at]
            if piece is None or piece < 0:
                ids += [self.bytes[b] for b in reversed(segment[at - 1].encode())]
                at -= 1
            else:
                ids.append(piece)
                at -= len(self.names[piece])
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        body = b"".join(map(self.__getitem__, self.segments.findall(marked)))
        return np.uint32(self.begin).tobytes() + body + np.uint32(self.end).tobytes()

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.written.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``ids``: all ids with begin and end, as little-endian unsigned 32-bit integers."""
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _loaded(model)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "ids": [pieces.encode(t or "") for t in batch[text]]})

    selected = docs.select(key, text)
    return selected.mapInPandas(run, f"`{key}` {selected.schema[key].dataType.simpleString()}, ids binary")


def decode(ids: Column, model_path: str) -> Column:
    """The text of encoded ids."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def run(batch: pd.Series) -> pd.Series:
        pieces = _loaded(model)
        return pd.Series([None if b is None else pieces.decode(b) for b in batch], dtype=object)

    return run(ids)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document and the text they decode to, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(read_table(spark, data_dir, "documents"), path)
    both = encoded.select("doc_id", "ids", decode(F.col("ids"), path).alias("decoded"))
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
