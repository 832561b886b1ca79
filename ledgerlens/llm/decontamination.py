"""Benchmark decontamination with an FM-index per shard of the training text.

Each Arrow batch of documents is a shard.  Words that no benchmark item holds cannot lie inside a
match, so a shard's index covers its runs of benchmark words only.  All phrases are searched at once,
backwards, through a wavelet matrix over the Burrows-Wheeler transform; occurrences are located from
sampled suffix positions, and overlapping ones merge into the spans to remove.  Documents are never
shuffled and a shard's work does not depend on how often a passage repeats elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.arrays import LETTER_WORDS, Words

#: Every so many positions of a run keep their place in the text.
SAMPLE_EVERY = 8

_SPAN = "array<struct<start:bigint,end:bigint>>"


class FMIndex:
    """Full-text index of a sequence of symbols from 1; 0 ends a run and never matches."""

    def __init__(self, symbols: np.ndarray, size: int):
        n = len(symbols)
        order = _suffix_order(symbols)
        self.last = symbols[order - 1]
        self.levels = max(1, int(size).bit_length())
        self.zeros = np.zeros(self.levels, np.int64)
        self.ones: list[np.ndarray] = []
        row = self.last
        for k in range(self.levels):
            bit = (row >> (self.levels - 1 - k)) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self.zeros[k] = n - self.ones[-1][-1]
            row = np.concatenate((row[bit == 0], row[bit == 1]))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size + 1))))
        start = np.concatenate(([True], symbols[:-1] == 0))
        step = np.arange(n) - np.maximum.accumulate(np.where(start, np.arange(n), 0))
        self.place = np.where(step[order] % SAMPLE_EVERY == 0, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        base = np.zeros_like(row)
        for k in range(self.levels):
            one = ((symbol >> (self.levels - 1 - k)) & 1).astype(bool)
            ones = self.ones[k]
            row = np.where(one, self.zeros[k] + ones[row], row - ones[row])
            base = np.where(one, self.zeros[k] + ones[base], base - ones[base])
        return row - base

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase (first, and one past the last)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for j in range(phrases.shape[1] - 1, -1, -1):
            at = np.flatnonzero((j < lengths) & (low < high))
            if len(at):
                symbol = phrases[at, j]
                low[at] = self.before[symbol] + self.rank(symbol, low[at])
                high[at] = self.before[symbol] + self.rank(symbol, high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk left until one whose place is kept."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        todo = np.flatnonzero(self.place[rows] < 0)
        while len(todo):
            symbol = self.last[rows[todo]]
            rows[todo] = self.before[symbol] + self.rank(symbol, rows[todo])
            steps[todo] += 1
            todo = todo[self.place[rows[todo]] < 0]
        return self.place[rows] + steps


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by doubling.  Each run's end is a symbol of its own, so runs decide the order."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())).astype(np.int64)
    width, n = 1, len(symbols)
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank.max() == n - 1:
            return order
        width *= 2


class Phrases:
    """The windows of a block of benchmark items, as numbers of their words."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        words = Words(texts, LETTER_WORDS)
        self.words, symbols = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple[int, ...], set[str]] = {}
        for k, item in enumerate(ids.to_pylist()):
            row = (symbols[words.first[k] : words.first[k + 1]] + 1).tolist()
            for i in range(max(1, len(row) - window + 1) if row else 0):
                found.setdefault(tuple(row[i : i + window]), set()).update([] if item is None else [str(item)])
        self.lengths = np.array([len(x) for x in found], np.int64)
        self.windows = np.array([(*x, *[0] * (window - len(x))) for x in found], np.int64).reshape(-1, window)
        self.items = [sorted(x) for x in found.values()]
        self.shortest = int(self.lengths.min()) if found else window
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.words & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number from 1, or 0 where no item has it."""
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        if len(at):
            place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
            out[at] = np.where(self.words[place] == hashes[at], place + 1, 0)
        return out


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and phrase of every occurrence in a shard."""
    nothing = (np.zeros(0, np.int64),) * 3
    symbols = phrases.number(words.hashes)
    if not len(symbols) or not len(phrases.lengths):
        return nothing
    new = symbols == 0
    new[words.first[:-1][words.counts() > 0]] = True
    run = np.cumsum(new)
    known = symbols > 0
    keep = np.flatnonzero(known & (np.bincount(run, weights=known)[run] >= phrases.shortest))
    if not len(keep):
        return nothing
    ends = np.flatnonzero(np.concatenate((np.diff(run[keep]) != 0, [True]))) + 1
    text, place = np.insert(symbols[keep], ends, 0), np.insert(keep, ends, -1)
    index = FMIndex(text, len(phrases.words))
    low, high = index.search(phrases.windows, phrases.lengths)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
    return place[index.locate(rows)], phrases.lengths[which], which


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases, text: str) -> Iterator[pa.RecordBatch]:
    """Add what a block of items hits to what earlier blocks hit."""
    for batch in batches:
        words = Words(batch[text], LETTER_WORDS)
        first, length, which = find_phrases(words, phrases)
        document = np.searchsorted(words.first, first, "right") - 1
        items = [set(x) for x in batch["found_items"].to_pylist()]
        for d, w in np.unique(np.stack((document, which)), axis=1).T.tolist():
            items[d].update(phrases.items[w])
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + length, -1)
        hit = np.cumsum(change[:-1]) > 0
        base = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)))
        starts, shift = words.first[:-1], base[words.offsets[:-1]]
        for d, spans in enumerate(batch["found_spans"].to_pylist()):
            for span in spans:  # words that an earlier block hit
                lo, hi = np.searchsorted(base[words.starts[starts[d] : words.first[d + 1]]] - shift[d], (span["start"], span["end"]))
                hit[starts[d] + lo : starts[d] + hi] = True
        opens, closes = hit.copy(), hit.copy()
        opens[1:] &= ~hit[:-1]
        closes[:-1] &= ~hit[1:]
        edges = starts[words.counts() > 0]
        opens[edges] = hit[edges]
        ends = words.first[1:][words.counts() > 0] - 1
        closes[ends] = hit[ends]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        owner = np.searchsorted(words.first, opens, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(base[words.starts[opens]] - shift[owner]), pa.array(base[words.ends[closes]] - shift[owner])], ["start", "end"])
        total = np.concatenate(([0], np.cumsum(hit)))
        yield pa.RecordBatch.from_pydict(
            {k: batch[k] for k in batch.schema.names}
            | {
                "found_words": pa.array(words.counts(), pa.int64()),
                "found_hit": pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
                "found_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                "found_spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()), spans),
            }
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_items: int = 50_000,
) -> DataFrame:
    """Find every run of ``window`` words that a document shares with a benchmark item.

    Words are ASCII letters, digits and characters from U+0080, with A-Z read as a-z.  An item of
    fewer words is searched whole.  Adds to each row ``found_words`` (its words), ``found_hit``
    (words inside any occurrence), ``found_items`` (ids as sorted strings) and ``found_spans``
    (merged occurrences in characters, end exclusive).  All other columns stay; they must not have
    these names.  Null and empty texts have no words; items without words match nothing; items without
    an id are searched, but not listed; repeated rows are each answered.  The benchmark is searched in blocks of
    ``block_items`` items, each broadcast to the tasks, so its size doesn't bound the job.
    """
    spark = docs.sparkSession
    out = docs.withColumns(
        {
            "found_words": F.lit(0).cast("long"),
            "found_hit": F.lit(0).cast("long"),
            "found_items": F.array().cast("array<string>"),
            "found_spans": F.array().cast(_SPAN),
        }
    )
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")

    def search(out: DataFrame, rows: list) -> DataFrame:
        table = pa.table({"id": pa.array([r[0] for r in rows], pa.string()), "text": pa.array([r[1] for r in rows], pa.string())}).combine_chunks()
        phrases = spark.sparkContext.broadcast(Phrases(*(c.chunk(0) if c.num_chunks else pa.array([], pa.string()) for c in table.columns), window))
        return out.mapInArrow(lambda batches: _scan(batches, phrases.value, text), out.schema)

    block: list = []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == block_items:
            out, block = search(out, block), []
    return search(out, block)


def remove_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """Cut the found spans out of the text (a space stays in their place) and drop the added columns."""
    cut = F.aggregate(
        "found_spans",
        F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.concat(done["kept"], F.substring(F.col(text), (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(" ")).alias("kept"),
            s["end"].alias("at"),
        ),
        lambda done: F.concat(done["kept"], F.substring(F.col(text), (done["at"] + 1).cast("int"), F.length(text))),
    )
    kept = F.when(F.size("found_spans") > 0, cut).otherwise(F.col(text))
    return found.withColumn(text, kept).drop("found_words", "found_hit", "found_items", "found_spans")


def contamination_report(spark, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words lie in those passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("found_words").alias("n_words"),
        F.col("found_hit").alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found_items"), 256).alias("items_sha256"),
        (F.col("found_hit") > 0).alias("contaminated"),
        F.col("found_spans").alias("spans"),
    )
