"""Fill-in-middle examples: a text is cut into three parts and its middle moves to the end.

Cuts fall between words (runs of ASCII letters, any other character by itself) or between
characters.  Texts stay UTF-8.  Where a text has characters of more than one byte, a
sparse index holds only those: where they stand, and how many bytes they and all before
them take beyond one each.  A binary search in it turns a place counted in characters into
one counted in bytes and back; between two entries, both differ by a constant.

Forms: ``psm`` puts prefix, suffix, middle in this order, ``spm`` suffix, prefix, middle,
each after its mark, and ``plain`` leaves the text as it is.  :func:`restore` rebuilds the
text from either.  All choices follow from a hash of the seed and the document's id.

Defined cases: a null text is an empty one; an empty text, or one that contains a mark,
stays plain; a null id is hashed as an empty one; repeated rows get the same result; an
empty table gives an empty result.  Only the named columns are read, so others never clash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import read_table

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
_BLOCK = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WideCharacters:
    """The characters of a UTF-8 text that take more than one byte."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0).astype(np.int32)
        lead = data[self.starts]
        extra = 1 + (lead >= 0xE0).astype(np.int32) + (lead >= 0xF0)
        self.excess = np.concatenate((np.zeros(1, np.int32), np.cumsum(extra, dtype=np.int32)))

    def characters(self, at: int) -> int:
        """Characters before a byte at which one begins."""
        return at - int(self.excess[np.searchsorted(self.starts, at)])

    def bytes(self, at: int) -> int:
        """Bytes before a character."""
        return at + int(self.excess[np.searchsorted(self.starts - self.excess[:-1], at)])


class Units:
    """The units between which a text may be cut: words, or characters."""

    def __init__(self, text: bytes, words: bool):
        data = np.frombuffer(text, np.uint8)
        self.size, self.words, self.wide = len(data), words, WideCharacters(data)
        if words:
            letter = _LETTER[data]
            self.begins = (data & 0xC0) != 0x80
            self.begins[1:] &= ~(letter[1:] & letter[:-1])
            self.before = np.cumsum([0] + [np.count_nonzero(self.begins[at:at + _BLOCK]) for at in range(0, self.size, _BLOCK)])
        self.count = int(self.before[-1]) if words else self.wide.characters(self.size)

    def cut(self, units: int) -> int:
        """Bytes that this many units take."""
        if units == self.count:
            return self.size
        if not self.words:
            return self.wide.bytes(units)
        block = int(np.searchsorted(self.before, units, "right")) - 1
        inside = np.flatnonzero(self.begins[block * _BLOCK:(block + 1) * _BLOCK])
        return block * _BLOCK + int(inside[units - self.before[block]])


def _check(marks: tuple[str, str, str]) -> None:
    """A mark must not begin where another one, or itself, has not ended: the text could not be restored."""
    for a in marks:
        for b in marks:
            if any(b.startswith(a[i:]) for i in range(a is b, len(a))) or (a != b and a in b):
                raise ValueError(f"the marks {a!r} and {b!r} can overlap")


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, words: bool = True,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every document.

    ``percent`` of the texts are cut, and of these ``suffix_first`` percent get the form ``spm``.
    """
    _check(marks)
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    def example(text: bytes, draws: str) -> tuple:
        one, two, three, four = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
        units = Units(text, words)
        if not text or three % 100 >= percent or any(m in text for m in (prefix_mark, suffix_mark, middle_mark)):
            return units.count, "plain", None, None, text
        first, last = (units.cut(u) for u in sorted((one % (units.count + 1), two % (units.count + 1))))
        start, end = prefix_mark + text[:first], suffix_mark + text[last:]
        form, parts = ("spm", (end, start)) if four % 100 < suffix_first else ("psm", (start, end))
        before = units.wide.characters(first)
        return (units.count, form, before, units.wide.characters(last) - before,
                b"".join((*parts, middle_mark, text[first:last])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [example(t.as_buffer().to_pybytes() if t.is_valid else b"", d.as_py())
                        for t, d in zip(part.column(1).cast(pa.large_binary()), part.column(2))]
                n, form, before, middle, output = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), 4)
    one, two, middle = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-in-middle example of every document and the text restored from it, as digests."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
