"""Vectorised words and shingles over the UTF-8 bytes of Arrow string columns.

Tasks that need every word of every text would spend most of their time creating Python
strings.  These helpers work on the column's byte buffer instead: words become 64-bit hashes,
about ten nanoseconds per character, in pieces of bounded size however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a piece may be longer only where a text has no space for that long.
PIECE = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

#: Bytes that belong to words cut at white space: all but space, tab, newline, VT, FF and CR.
SPACE_WORDS = np.ones(256, bool)
SPACE_WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes that belong to words of ASCII letters, digits and all other characters from U+0080.
LETTER_WORDS = np.zeros(256, bool)
LETTER_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += np.uint64(32)
_LOWER += np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more than texts).

    A null counts as an empty text.
    """
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Cut the bytes at starts of texts or, in long texts, before a single space between words."""
    low, end = 0, len(data)
    while low < end:
        high = low + size
        if high >= end:
            high = end
        else:
            start = offsets[np.searchsorted(offsets, high, "right") - 1]
            high = int(start) if start > low else _next_space(data, high, int(offsets[np.searchsorted(offsets, high, "right")]))
        yield low, high
        low = high


def _next_space(data: np.ndarray, low: int, end: int) -> int:
    while low < end - 1:
        part = data[low - 1 : min(end, low + 65536)]
        letters = ((part | 0x20) >= 0x61) & ((part | 0x20) <= 0x7A)
        found = np.flatnonzero((part[1:-1] == 0x20) & letters[:-2] & letters[2:])
        if len(found):
            return low + int(found[0])
        low += 65530
    return end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, PIECE + 65536), base)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``fold`` reads A-Z as a-z."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    codes = _LOWER[data] if fold else data.astype(np.uint64) + np.uint64(1)
    codes *= up[: len(data)]
    np.cumsum(codes, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of a column: hashes, byte spans and the first word of each text."""

    def __init__(self, column: pa.Array, members: np.ndarray = SPACE_WORDS, fold: bool = True, stem: int = 0):
        """``stem`` adds hashes of each word's first so many bytes."""
        self.data, self.offsets = text_bytes(column)
        found: list[tuple[np.ndarray, ...]] = []
        for low, high in pieces(self.data, self.offsets):
            data = self.data[low:high]
            inside = members[data]
            texts = self.offsets[np.searchsorted(self.offsets, low) : np.searchsorted(self.offsets, high)] - low
            before = np.zeros(len(data) + 1, bool)
            before[1:] = inside
            before[texts] = False
            starts = np.flatnonzero(inside & ~before[:-1])
            after = np.zeros(len(data) + 1, bool)
            after[:-1] = inside
            after[texts] = False
            ends = np.flatnonzero(inside & ~after[1:]) + 1
            hashes = span_hashes(data, starts, ends, fold)
            stems = span_hashes(data, starts, np.minimum(starts + stem, ends), fold) if stem else hashes[:0]
            found.append((hashes, starts + low, ends + low, stems))
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        self.hashes, self.starts, self.ends, self.stems = (np.concatenate(x) for x in zip(empty, *found))
        self.first = np.searchsorted(self.starts, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, and where each text's begin.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    n, first = words.counts(), words.first
    text = np.repeat(np.arange(len(n), dtype=np.int64), n)
    value = np.zeros(len(words.hashes), np.uint64)
    for k in range(size):
        part = words.hashes[k:] * np.uint64(2 * k + 1) if k else words.hashes
        value[: len(part)] = value[: len(part)] * _BASE + part
    keep = np.arange(len(text)) + size <= first[1:][text]
    for i in np.flatnonzero((n > 0) & (n < size)):
        whole = np.uint64(n[i])
        for h in words.hashes[first[i] : first[i + 1]]:
            whole = np.uint64((int(whole) * int(_BASE) + int(h)) % (1 << 64))
        value[first[i]], keep[first[i]] = whole, True
    value, text = mix(value[keep]), text[keep]
    counts = np.bincount(text, minlength=len(n))
    begin = np.concatenate(([0], np.cumsum(counts)))
    out = [np.unique(value[begin[i] : begin[i + 1]]) for i in range(len(n))]
    sizes = np.array([len(x) for x in out], np.int64)
    return np.concatenate(out) if out else value, np.concatenate(([0], np.cumsum(sizes)))
