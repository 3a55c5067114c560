"""Hashes of the words of many texts at once, in numpy.

Words are runs of bytes other than ASCII white space.  A word's hash is a sum of
byte codes times position codes, modulo 2 ** 64, passed through a mixing function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 18


def scatter(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def join_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    with np.errstate(over="ignore"):
        return scatter(a * np.uint64(3) + scatter(b))


_BYTES = scatter(np.arange(256))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of several texts in one buffer; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    buffer: bytes
    names: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """The name of the ``size`` words that begin at each word; those that leave a text mean nothing.

        Built from windows of half the size, so the cost grows with the logarithm of it.
        """
        power, width, done, whole = self.names, 1, 0, None
        while size:
            if size & 1:
                part = power[done:]
                whole = part if whole is None else join_names(whole[:len(part)], part)
                done += width
            size >>= 1
            if size:
                power = join_names(power[:-width], power[width:]) if len(power) > width else power[:0]
                width *= 2
        return whole


def _chunk(data: np.ndarray, positions: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    begins, ends = edge[::2], edge[1::2]
    if not len(begins):
        return begins.astype(np.uint64), begins, ends
    sizes = ends - begins
    if len(positions[0]) < sizes.max():
        positions[0] = scatter(np.arange(1 << 32, (1 << 32) + 2 * int(sizes.max()))) | np.uint64(1)
    at = np.flatnonzero(~space)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(len(at)) - np.repeat(firsts, sizes)
    with np.errstate(over="ignore"):
        sums = np.add.reduceat(_BYTES[data[at]] * positions[0][place], firsts)
    return scatter(sums + sizes.astype(np.uint64)), begins, ends


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; null texts have none.  ``lower`` ignores the case of A to Z."""
    raw = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    buffer = b"\n".join(raw)
    data = np.frombuffer(buffer, np.uint8)
    positions, found, at = [np.zeros(0, np.uint64)], [], 0
    while at < len(data):
        stop = min(at + _CHUNK, len(data))
        while stop < len(data) and not _SPACE[data[stop]]:
            more = np.flatnonzero(_SPACE[data[stop:stop + _CHUNK]])
            stop = stop + int(more[0]) if len(more) else min(stop + _CHUNK, len(data))
        part = data[at:stop]
        names, begins, ends = _chunk(_LOWER[part] if lower else part, positions)
        found.append((names, begins + at, ends + at))
        at = stop
    names, begins, ends = (np.concatenate(x) for x in zip(*found)) if found else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    starts = np.cumsum([0] + [len(t) + 1 for t in raw])
    return Words(buffer, names, begins, ends, np.searchsorted(begins, starts))
