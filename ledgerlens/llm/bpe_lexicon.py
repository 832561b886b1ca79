"""Byte-level BPE with a minimal transducer for frequent words.

The pieces that occur most often in the corpus are compiled into a minimal acyclic automaton whose arcs
add up to each piece's number, and so to its ids.  The file is written once to the shared folder, Spark
hands each executor a copy, and the Python workers of an executor map the same memory.  Pieces that the
automaton doesn't hold are merged pair by pair, as the vocabulary's merge order says, so the ids equal
those of the vocabulary's own encoder for every text.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm.pretokens import PieceTable, count_pieces, encode_texts, gather
from ledgerlens.session import state_dir
from ledgerlens.sources.sinks import filesystem

#: Distinct pieces that the automaton holds, at most.
FREQUENT = 50_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a printable letter: itself, or the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Token ids, their bytes, and which neighbours merge, in which order."""

    tokens: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]  # pair -> (order, merged id)
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        tokens = {plain(t): i for t, i in stored["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        merges = {}
        for order, (left, right) in enumerate(pairs):
            a, b = plain(left), plain(right)
            merges.setdefault((tokens[a], tokens[b]), (order, tokens[a + b]))
        return cls(tokens, merges, {t["content"]: t["id"] for t in stored["added_tokens"]})

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word: join neighbours, earliest merge first, until no pair is left that merges.

        All words take one step at a time together.
        """
        if not hasattr(self, "_keys"):
            pairs = np.array([a << 16 | b for a, b in self.merges], np.int64)
            by_key = np.argsort(pairs)
            self._keys = np.append(pairs[by_key], np.iinfo(np.int64).max)
            self._order = np.append(np.array([m[0] for m in self.merges.values()], np.int64)[by_key], len(pairs))
            self._merged = np.array([m[1] for m in sorted(self.merges.values())], np.int64)
            self._letters = np.array([self.tokens[bytes([i])] for i in range(256)], np.int64)
        never = len(self._keys) - 1
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        ids = self._letters[np.frombuffer(b"".join(words), np.uint8)]
        while len(ids):
            key = np.append(ids[:-1] << 16 | ids[1:], -1)
            place = np.searchsorted(self._keys, key)
            order = np.where(self._keys[place] == key, self._order[place], never)
            order[np.flatnonzero(np.diff(word, append=-1))] = never  # a word's last id has no right neighbour
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(order, starts)
            size = np.diff(starts, append=len(ids))
            for k in np.flatnonzero(least == never).tolist():
                out[word[starts[k]]] = ids[starts[k] : starts[k] + size[k]]
            joins = (order == np.repeat(least, size)) & (order < never)
            run = np.arange(len(ids)) - np.maximum.accumulate(np.where(joins, -1, np.arange(len(ids))))
            joins &= run % 2 == 1  # of overlapping pairs the left one merges
            ids = np.where(joins, self._merged[np.minimum(order, never - 1)], ids)
            keep = np.repeat(least < never, size)
            keep[1:] &= ~joins[:-1]
            ids, word = ids[keep], word[keep]
        return out

    def token_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, and where each id's begin and how many they are."""
        by_id = {i: t for t, i in self.tokens.items()} | {i: t.encode() for t, i in self.special.items()}
        rows = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        size = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.frombuffer(b"".join(rows), np.uint8), np.cumsum(size) - size, size


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """A minimal acyclic transducer from words to lists of ids, as one array of integers.

    States with the same continuations are shared.  The numbers on a word's arcs add up to its place
    among all words in byte order.  Layout: the lengths of six parts, then arc keys (state * 256 +
    byte, ascending), arc targets, arc numbers, whether each state ends a word, where each word's ids
    begin, and all ids.
    """
    known: dict[tuple, int] = {}
    below: list[int] = []  # words that continue from each state, its own end included
    states: list[tuple] = []

    def freeze(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, *arcs)
        if key not in known:
            known[key] = len(states)
            states.append(key)
            below.append(final + sum(below[t] for _, t in arcs))
        return known[key]

    path: list[list] = [[False, []]]  # open states along the last word: ends a word, arcs so far
    last = b""
    for word in sorted(words):
        shared = len(os.path.commonprefix([last, word]))
        for k in range(len(last), shared, -1):
            final, arcs = path.pop()
            path[-1][1].append((last[k - 1], freeze(final, arcs)))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    for k in range(len(last), 0, -1):
        final, arcs = path.pop()
        path[-1][1].append((last[k - 1], freeze(final, arcs)))
    root = freeze(*path[0])
    arcs = []
    for state, (final, *out) in enumerate(states):
        number = int(final)
        for byte, target in out:
            arcs.append(((root - state) * 256 + byte, root - target, number))  # the root becomes state 0
            number += below[target]
    arcs.sort()
    ids = [words[w] for w in sorted(words)]
    parts = [
        *(np.array([a[k] for a in arcs], np.int64) for k in range(3)),
        np.array([s[0] for s in reversed(states)], np.int64),
        np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64),
        np.array([i for x in ids for i in x], np.int64),
    ]
    return np.concatenate([np.array([len(p) for p in parts], np.int64), *parts])


class Lexicon:
    """Reads the array that ``compile_lexicon`` made, from memory or a mapped file."""

    def __init__(self, stored: np.ndarray):
        ends = 6 + np.cumsum(stored[:6])
        self.keys, self.targets, self.numbers, self.final, self.begin, self.ids = (stored[b - n : b] for b, n in zip(ends, stored[:6]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place, or -1; all words take one step at a time together."""
        out = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return out
        size = np.fromiter(map(len, words), np.int64, len(words))
        data, first = np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size
        at, state, number = np.flatnonzero(size > 0), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(at):
            key = state[at] * 256 + data[first[at] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            at, arc, step = at[found], arc[found], step + 1
            state[at] = self.targets[arc]
            number[at] += self.numbers[arc]
            done = size[at] == step
            ended = at[done]
            out[ended] = np.where(self.final[state[ended]] == 1, number[ended], -1)
            at = at[~done]
        return out


def frequent_pieces(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> list[bytes]:
    """The pieces that occur most often in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = count_pieces(batch[text])
            yield pa.RecordBatch.from_pydict({"piece": pa.array(words, pa.binary()), "n": pa.array(counts, pa.int64())})

    counts = docs.select(text).mapInArrow(count, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n")).where("n > 1").checkpoint()
    least = counts.groupBy("n").count().orderBy(F.desc("n"))
    held, bound = 0, 2
    for row in least.toLocalIterator():  # few, as counts repeat
        held += row["count"]
        if held > most:
            bound = row["n"] + 1
            break
    return [bytes(row["piece"]) for row in counts.where(F.col("n") >= bound).collect()]


def share_lexicon(spark: SparkSession, stored: np.ndarray) -> str:
    """Write the automaton to the shared folder and let Spark copy it to each executor; returns its name."""
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{state_dir(spark, 'lexicons')}/{name}"
    fs, target = filesystem(spark, path)
    out = fs.create(target)
    out.write(stored.tobytes())
    out.close()
    spark.sparkContext.addFile(fs.makeQualified(target).toString())
    return name


class Codec:
    """Encodes and decodes columns of texts in a Python worker."""

    def __init__(self, vocabulary: Vocabulary, name: str):
        self.vocabulary = vocabulary
        self.lexicon = Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))
        self.table = PieceTable(self.encode_pieces)
        self.letters, self.start, self.size = vocabulary.token_bytes()

    def encode_pieces(self, words: list[bytes]) -> list[np.ndarray]:
        begin, ids, places = self.lexicon.begin, self.lexicon.ids, self.lexicon.find(words).tolist()
        merged = iter(self.vocabulary.merge([w for w, k in zip(words, places) if k < 0]))
        return [ids[begin[k] : begin[k + 1]] if k >= 0 else next(merged) for k in places]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return encode_texts(column, self.table, self.vocabulary.special)

    def decode(self, ids: np.ndarray) -> str:
        return gather(self.letters, self.start[ids], self.size[ids]).tobytes().decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def encode_and_decode(docs: DataFrame, path: str, text: str = "text", ids: bool = True) -> DataFrame:
    """Add ``ids`` (unless told not to), ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to every row.

    ``path`` is a byte-level BPE vocabulary file that the driver can read.  The hashes are of the
    decimal ids joined by commas and of the text that the ids decode to.  A null text counts as empty.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(path)
    frequent = frequent_pieces(docs, text)
    name = share_lexicon(spark, compile_lexicon(dict(zip(frequent, map(np.ndarray.tolist, vocabulary.merge(frequent))))))
    shared = spark.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _codecs:
            _codecs.clear()
            _codecs[name] = Codec(shared.value, name)
        codec = _codecs[name]
        decimal = np.array([str(i) for i in range(len(codec.size))], object)
        for whole in batches:
            for k in range(0, len(whole), 1000):
                batch = whole.slice(k, 1000)
                flat, begin = codec.encode(batch[text])
                texts = [flat[a:b] for a, b in zip(begin[:-1], begin[1:])]
                new = {
                    "n_tokens": pa.array(np.diff(begin), pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(",".join(decimal[x]).encode()).hexdigest() for x in texts], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in texts], pa.string()),
                }
                if ids:
                    new["ids"] = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_pydict({c: batch[c] for c in batch.schema.names} | new)

    new = {"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}
    new |= {"ids": F.array().cast("array<int>")} if ids else {}
    return docs.mapInArrow(code, docs.withColumns(new).schema)


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and hashes of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_file(), ids=False).drop("text")
