"""Words of whole texts as 64-bit hashes, computed for many documents at once with numpy.

Texts are handled as UTF-8 bytes.  A word is a maximal run of word bytes, A-Z
counts as a-z, and its hash depends on nothing but those bytes, so hashes made
in different tasks compare.  A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16

#: Everything but blanks (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]
_powers = {}


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept for later calls."""
    if len(_powers.get("up", ())) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """Words of consecutive documents: those of document ``i`` are ``bounds[i]:bounds[i + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray

    def documents(self) -> np.ndarray:
        """The document, counted from ``first``, of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Spans(NamedTuple):
    """Byte positions and prefix sums of one piece of text, from which hashes of words and stems follow."""

    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Hash of every word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self.sums[ends] - self.sums[self.starts]) * _powers_to(len(self.sums))[1][self.starts])


def spans(data: np.ndarray, word_bytes: np.ndarray) -> Spans:
    """The words of one piece of text, given as an array of bytes."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(word_bytes, data, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers_to(len(data) + 1)[0][: len(data)], out=sums[1:])
    return Spans(edges[::2], edges[1::2], sums)


def pieces(data: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a long text between words, so that working memory does not grow with it."""
    start = 0
    while len(data) - start > BLOCK_BYTES:
        gaps = np.flatnonzero(~word_bytes[data[start : start + BLOCK_BYTES]])
        stop = start + int(gaps[-1]) + 1 if len(gaps) else len(data)
        yield start, data[start:stop]
        start = stop
    yield start, data[start:]


def _bytes_of(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text, converted a few at a time, so that a long column is never held twice."""
    for start in range(0, len(texts), 256):
        for data in texts.slice(start, 256).cast(pa.large_binary()).to_pylist():
            yield data or b""


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, byte offset of each text, joined bytes) of about ``BLOCK_BYTES`` each.

    A text is never divided; texts are parted by a line feed.
    """
    rows, size, first = [], 0, 0
    for i, data in enumerate(_bytes_of(texts)):
        if rows and size + len(data) > BLOCK_BYTES:
            yield first, *_joined(rows)
            rows, size, first = [], 0, i
        rows.append(data)
        size += len(data) + 1
    if rows:
        yield first, *_joined(rows)


def _joined(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *(len(row) + 1 for row in rows)])
    return offsets, np.frombuffer(b"\n".join([*rows, b""]), dtype=np.uint8)


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Word hashes of all texts, a block of whole documents at a time."""
    for first, offsets, data in blocks(texts):
        starts, hashes = [], []
        for at, piece in pieces(data, word_bytes):
            found = spans(piece, word_bytes)
            starts.append(found.starts + at)
            hashes.append(found.hashes())
        yield Words(first, np.searchsorted(np.concatenate(starts), offsets), np.concatenate(hashes))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the bounds of each document's runs.

    A document with fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    found = np.empty(bounds[-1], dtype=np.uint64)
    rank = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    start = np.repeat(words.bounds[:-1], sizes) + rank
    length = np.repeat(np.minimum(counts, width), sizes)
    for n in np.unique(length):
        at = start[chosen := length == n]
        total = np.full(len(at), n, dtype=np.uint64)
        for i in range(n):
            total = total * np.uint64(0xD6E8FEB86659FD93) + words.hashes[at + i]
        found[chosen] = mix(total)
    return found, bounds


def distinct_shingles(texts: pa.Array, word_bytes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, in order, its distinct shingles as sorted hashes."""
    for words in words_of(texts, word_bytes):
        hashes, bounds = shingles(words, width)
        for i in range(len(bounds) - 1):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])
