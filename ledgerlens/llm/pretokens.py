"""Split texts into the pieces that a byte-level BPE encodes one by one, and number those pieces.

The split is that of the pattern which such vocabularies are made with: an English contraction
ending, or a run of letters, of numbers or of other characters with at most one space before it, or
white space.  It works on whole columns of bytes.  Each distinct piece is encoded once and kept.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import pieces, span_hashes, text_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)

#: Characters with the White_Space property.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

#: What may follow an apostrophe in a piece of its own.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_kinds: list[np.ndarray] = []


def _kind_table() -> np.ndarray:
    if not _kinds:
        by_category = {"L": LETTER, "N": NUMBER}
        table = np.array([by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
        table[list(WHITE_SPACE)] = SPACE
        _kinds.append(table)
    return _kinds[0]


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    table = _kind_table()
    kinds = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0).astype(np.int64)
        code = (data[lead] & (0x7F >> size)).astype(np.int64)
        for k in range(1, 4):
            at = size > k
            code[at] = code[at] * 64 + (data[lead[at] + k] & 63)
        for k in range(4):
            kinds[lead[size > k] + k] = table[code[size > k]]
    return kinds


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start, given where texts start."""
    kinds = _byte_kinds(data)
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    text = np.zeros(len(data) + 1, bool)
    text[texts] = text[-1] = begins[0] = True
    begins |= text
    after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~text[1:-1]) + 1
    plain = data[after - 1] == 0x20
    begins[after[plain]] = False
    last = after - 1  # the last white-space character stands apart from those before it
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    begins[last] = True
    for i in np.flatnonzero((data == 0x27) & begins[:-1]).tolist():
        follows = data[i + 1 : i + 3].tobytes()
        for ending in ENDINGS:
            stop = i + 1 + len(ending)
            if follows.startswith(ending) and not text[i + 1 : stop].any():
                begins[i + 1 : stop] = False
                begins[stop] = True
                break
    return np.flatnonzero(begins[:-1])


class PieceTable:
    """Ids of every distinct piece met so far; ``encode`` gives those of new ones."""

    def __init__(self, encode: Callable[[list[bytes]], list], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.hashes, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)
        self.near_hash, self.near_entry = np.zeros(1 << 18, np.uint64), np.zeros(1 << 18, np.int32)  # the latest piece by its hash's last bits

    def places(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The entry of each piece of these bytes."""
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends, fold=False)
        if len(self.hashes) > self.most:
            self.clear()
        slot = (hashes & np.uint64(len(self.near_hash) - 1)).astype(np.int64)
        out = self.near_entry[slot].astype(np.int64)
        far = np.flatnonzero(self.near_hash[slot] != hashes)
        distinct, first, which = np.unique(hashes[far], return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != distinct)
        if len(new):
            begin, end = starts[far[first[new]]].tolist(), ends[far[first[new]]].tolist()
            found = self.encode([data[a:b].tobytes() for a, b in zip(begin, end)])
            size = np.fromiter(map(len, found), np.int64, len(found))
            entry = len(self.size) + np.arange(len(new))
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(size) - size))
            self.size = np.concatenate((self.size, size))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint16, int(size.sum()))))
            self.hashes, self.entry = np.insert(self.hashes, at[new], distinct[new]), np.insert(self.entry, at[new], entry)
            at = np.searchsorted(self.hashes, distinct)
        out[far] = self.entry[at][which] if len(far) else 0
        self.near_hash[slot[far]], self.near_entry[slot[far]] = hashes[far], out[far]
        return out


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``start``, one after the other."""
    ends = np.cumsum(size)
    return values[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - ends + size, size)]


def encode_texts(column: pa.Array, table: PieceTable, special: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's begin.  Nulls count as empty.

    A special string within a text becomes its own id, and the text is encoded around it.
    """
    owner, marks = None, {}
    for string, number in special.items():
        if pc.any(pc.match_substring(column, string)).as_py():
            parts, owner = [], []
            for i, text in enumerate(column.to_pylist()):
                for k, part in enumerate((text or "").split(string)):
                    if k:
                        marks[len(parts)] = number
                        parts.append("")
                        owner.append(i)
                    parts.append(part)
                    owner.append(i)
            texts, column = len(column), pa.array(parts, pa.large_string())
            break  # these vocabularies have one special string
    data, offsets = text_bytes(column)
    found, counts = [], np.zeros(len(offsets), np.int64)
    for low, high in pieces(data, offsets):
        part = data[low:high]
        starts = piece_starts(part, offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low)
        at = table.places(part, starts)
        found.append(gather(table.ids, table.start[at], table.size[at]))
        text = np.searchsorted(offsets, starts + low, "right")
        counts += np.bincount(text, weights=table.size[at], minlength=len(counts)).astype(np.int64)[: len(counts)]
    ids, begin = np.concatenate(found) if found else np.zeros(0, np.uint16), np.cumsum(counts)
    if owner is not None:
        where = np.array(list(marks), np.int64)
        ids = np.insert(ids, begin[where], list(marks.values()))
        sizes = np.diff(begin)
        sizes[where] += 1
        begin = np.concatenate(([0], np.cumsum(np.bincount(owner, weights=sizes, minlength=texts)))).astype(np.int64)
    return ids, begin


def count_pieces(column: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct pieces of all texts and how often each occurs."""
    data, offsets = text_bytes(column)
    hashes, begin, end = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, high in pieces(data, offsets):
        part = data[low:high]
        starts = piece_starts(part, offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low)
        ends = np.append(starts[1:], len(part))
        hashes.append(span_hashes(part, starts, ends, fold=False))
        begin.append(starts + low)
        end.append(ends + low)
    _, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
    spans = zip(np.concatenate(begin)[first].tolist(), np.concatenate(end)[first].tolist())
    return [data[a:b].tobytes() for a, b in spans], counts
