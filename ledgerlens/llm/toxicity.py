"""Toxicity: a small convolutional text classifier over hashed word embeddings.

A word's vector is the sum of two hashed embeddings, one of the word and one of its first bytes, so
inflected forms share evidence.  Filters one, two and three words wide slide over the text, each keeps
its highest response, and a logistic layer weighs those.  Every labelled text teaches: each task trains the
shared classifier on its own texts, and after each round the changed numbers are averaged.  Cut-offs are set
per language, and the language is guessed from the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.arrays import LETTER_WORDS, Words
from ledgerlens.llm.key_bitmap import with_keys
from ledgerlens.llm.language_id import fold
from ledgerlens.session import checkpoint_root

WORD_BITS, STEM_BITS, STEM_BYTES = 16, 14, 5
WIDTHS, FILTERS, DEPTH = (1, 2, 3), 8, 12

#: Labelled texts that a task trains on between two averages, about, and how often averages are taken.
PART_ROWS, ROUNDS = 8000, 3

#: Cut-offs are whole multiples of half of this part of a logit.
LOGIT_STEPS = 100

#: Languages get a cut-off of their own from so many positive texts in the calibration part.
LEAST_POSITIVES = 15

#: Words handled at once; the highest responses of a text's parts combine.
BLOCK = 1 << 16


@dataclass
class Texts:
    """Two numbers for each word; each text is followed by two words that mean nothing."""

    words: np.ndarray
    stems: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        return cls._spaced(*cls._numbers(column))

    @staticmethod
    def packed(column: pa.Array) -> pa.Array:
        """Each text as pairs of 16-bit numbers, one pair for a word."""
        pairs, first = Texts._numbers(column)
        return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(4 * first.astype(np.int64)), pa.py_buffer(pairs)]).cast(pa.binary())

    @classmethod
    def unpacked(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        pairs = np.frombuffer(column.buffers()[2] or b"", np.uint16)[offsets[0] // 2 : offsets[-1] // 2]
        return cls._spaced(pairs.reshape(-1, 2), (offsets - offsets[0]) // 4)

    @staticmethod
    def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = Words(column, LETTER_WORDS, stem=STEM_BYTES)
        pairs = (found.hashes >> np.uint64(64 - WORD_BITS), found.stems >> np.uint64(64 - STEM_BITS))
        return np.stack(pairs, axis=1).astype(np.uint16), found.first

    @classmethod
    def _spaced(cls, pairs: np.ndarray, first: np.ndarray) -> Texts:
        ends = np.repeat(first[1:], 2)
        words, stems = (np.insert(x.astype(np.int64) + 1, ends, 0) for x in pairs.T)
        return cls(words, stems, first + 2 * np.arange(len(first)))


@dataclass
class ToxicityModel:
    words: np.ndarray = field(default_factory=lambda: np.random.default_rng(3).normal(0, 0.1, ((1 << WORD_BITS) + 1, DEPTH)).astype(np.float32))
    stems: np.ndarray = field(default_factory=lambda: np.random.default_rng(4).normal(0, 0.1, ((1 << STEM_BITS) + 1, DEPTH)).astype(np.float32))
    filters: list[np.ndarray] = field(default_factory=lambda: [np.random.default_rng(w).normal(0, 0.3, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS])
    weights: np.ndarray = field(default_factory=lambda: np.full(FILTERS * len(WIDTHS), 0.1, np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.full(1, -2.0, np.float32))
    votes: np.ndarray | None = None  # log probability of each word's bucket by language
    cuts: np.ndarray | None = None  # logit that counts as even, by language

    def learned(self) -> list[np.ndarray]:
        return [self.words, self.stems, *self.filters, self.weights, self.bias]

    def responses(self, texts: Texts, low: int, high: int) -> list[np.ndarray]:
        """Filter responses at the positions from ``low`` to ``high``, by width."""
        end = min(len(texts.words), high + WIDTHS[-1] - 1)
        vectors = self.words[texts.words[low:end]] + self.stems[texts.stems[low:end]]
        vectors[texts.words[low:end] == 0] = 0
        out = []
        for kernel in self.filters:
            total = vectors[: high - low] @ kernel[0]
            for j in range(1, len(kernel)):
                part = vectors[j : high - low + j] @ kernel[j]
                total[: len(part)] += part
            out.append(total)
        return out

    def pooled(self, texts: Texts) -> np.ndarray:
        """Each text's highest response of every filter, at least 0."""
        out = np.zeros((len(texts.first) - 1, len(self.weights)), np.float32)
        for low in range(0, int(texts.first[-1]), BLOCK):
            high = min(low + BLOCK, int(texts.first[-1]))
            a = int(np.searchsorted(texts.first, low, "right")) - 1
            b = int(np.searchsorted(texts.first, high, "left"))
            starts = np.maximum(texts.first[a:b] - low, 0)
            for k, total in enumerate(self.responses(texts, low, high)):
                part = out[a:b, k * FILTERS : (k + 1) * FILTERS]
                np.maximum(part, np.maximum.reduceat(total, starts, axis=0), out=part)
        return out

    def languages(self, texts: Texts) -> np.ndarray:
        """The likeliest language of each text by its words."""
        total = np.zeros((len(texts.first) - 1, self.votes.shape[1]))
        for k in range(self.votes.shape[1]):
            total[:, k] = np.diff(np.concatenate(([0.0], np.cumsum(self.votes[texts.words, k], dtype=np.float64)))[texts.first])
        return total.argmax(axis=1)

    def logits(self, texts: Texts) -> np.ndarray:
        return self.pooled(texts) @ self.weights + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - self.cuts[self.languages(texts)], -30, 30).astype(np.float64)))


def _fit(model: ToxicityModel, sums: list[np.ndarray], texts: Texts, truth: np.ndarray, epochs: int, rate: float = 0.05) -> None:
    """Adagrad on single texts; ``sums`` are the squared slopes so far.  Only the words with a filter's highest response get a slope."""
    order = np.random.default_rng(5)

    def move(values: np.ndarray, total: np.ndarray, at, slope: np.ndarray) -> None:
        np.add.at(total, at, slope**2)
        np.add.at(values, at, -rate * slope / np.sqrt(total[at]))

    for _ in range(epochs):
        for i in order.permutation(len(truth)):
            low, high = int(texts.first[i]), int(texts.first[i + 1])
            found = model.responses(texts, low, high)
            best = np.concatenate([x.argmax(axis=0) for x in found])
            value = np.maximum(np.concatenate([x.max(axis=0) for x in found]), 0)
            error = 1 / (1 + np.exp(-float(value @ model.weights + model.bias[0]))) - truth[i]
            if abs(error) < 0.02:
                continue
            back = error * model.weights * (value > 0)
            move(model.weights, sums[-2], slice(None), error * value + 1e-4 * model.weights)
            move(model.bias, sums[-1], slice(None), np.full(1, error))
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    at = np.minimum(low + best[own] + j, high - 1)
                    words, stems = texts.words[at], texts.stems[at]
                    vectors = (model.words[words] + model.stems[stems]) * (words > 0)[:, None]
                    slope = back[own][:, None] * model.filters[k][j].T * (words > 0)[:, None]
                    move(model.filters[k], sums[2 + k], (j,), (back[own][:, None] * vectors).T)
                    move(model.words, sums[0], words, slope)
                    move(model.stems, sums[1], stems, slope)


def _rows(parts: list[np.ndarray]) -> np.ndarray:
    """All numbers of a model as rows of one width, so that a word's vector is one row."""
    flat = np.concatenate([x.ravel() for x in parts])
    return np.pad(flat, (0, -len(flat) % DEPTH)).reshape(-1, DEPTH)


def _put(parts: list[np.ndarray], rows: np.ndarray) -> None:
    flat, low = rows.ravel(), 0
    for x in parts:
        x[...] = flat[low : low + x.size].reshape(x.shape)
        low += x.size


def _train(texts: DataFrame, epochs: int) -> ToxicityModel:
    """Rounds of training in every task at once.  A number becomes the mean over the tasks that changed it."""
    model = ToxicityModel()
    sums = [np.full_like(x, 1e-3) for x in model.learned()]
    names = [f"{kind}{k}" for kind in ("value", "sum") for k in range(DEPTH)]
    for _ in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(np.hstack((_rows(model.learned()), _rows(sums))))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before, own = shared.value, ToxicityModel()
            own_sums = [np.empty_like(x) for x in own.learned()]
            _put(own.learned(), before[:, :DEPTH])
            _put(own_sums, before[:, DEPTH:])
            for batch in batches:
                _fit(own, own_sums, Texts.unpacked(batch["words"]), batch["toxic"].to_numpy(zero_copy_only=False), epochs)
            after = np.hstack((_rows(own.learned()), _rows(own_sums)))
            changed = np.flatnonzero((after != before).any(axis=1))
            yield pa.RecordBatch.from_pydict({"place": pa.array(changed, pa.int32())} | {n: pa.array(after[changed, k]) for k, n in enumerate(names)})

        changes = texts.select("words", "toxic").mapInArrow(learn, "place int, " + ", ".join(f"{n} float" for n in names))
        means = changes.groupBy("place").agg(*[F.avg(n).cast("float").alias(n) for n in names]).toArrow()
        rows = shared.value.copy()
        rows[means["place"].to_numpy()] = np.stack([means[n].to_numpy() for n in names], axis=1)
        _put(model.learned(), rows[:, :DEPTH])
        _put(sums, rows[:, DEPTH:])
        shared.unpersist()
    return model


def _word_votes(texts: DataFrame) -> np.ndarray:
    """Log probability of each word's bucket in each language, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, languages = Texts.unpacked(batch["words"]), batch["lang"].dictionary_encode()
            of = np.repeat(languages.indices.to_numpy(), np.diff(found.first))
            for k, lang in enumerate(languages.dictionary.to_pylist()):
                words, counts = np.unique(found.words[of == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(words, pa.int32()), "n": pa.array(counts, pa.int64())})

    found = texts.select("words", "lang").where("lang <> ''").mapInArrow(count, "lang string, word int, n long")
    found = found.groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    names, own = np.unique(found["lang"].to_numpy().astype(str), return_inverse=True)
    counts = np.full(((1 << WORD_BITS) + 1, max(1, len(names))), 0.1)
    counts[found["word"].to_numpy(), own] += found["n"].to_numpy()
    votes = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    votes[0] = 0
    return votes


def _even_logit(steps: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The cut-off with the best F1 score, in the middle of the gap beside it."""
    below, at = np.unique(-steps, return_inverse=True)
    hits = np.cumsum(np.bincount(at, toxic))
    k = int((2 * hits / (np.cumsum(np.bincount(at, texts)) + hits[-1])).argmax())
    return -float(below[k] + below[min(k + 1, len(below) - 1)]) / 2 / LOGIT_STEPS


def _cuts(texts: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Each language's cut-off, from all texts kept out of the training."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Texts.unpacked(batch["words"])
            steps = np.rint(np.clip(shared.value.logits(found), -30, 30) * LOGIT_STEPS)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(shared.value.languages(found), pa.int32()), "step": pa.array(steps, pa.int32()), "toxic": batch["toxic"]})

    found = texts.select("words", "toxic").mapInArrow(answer, "lang int, step int, toxic double")
    found = found.groupBy("lang", "step").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toArrow()
    lang, *counts = (found[n].to_numpy() for n in ("lang", "step", "texts", "toxic"))
    enough = lambda part: counts[2][part].sum() >= LEAST_POSITIVES
    even = lambda part: _even_logit(*(x[part] for x in counts))
    everywhere = np.full(len(lang), True)
    shared_cut = even(everywhere) if enough(everywhere) else 0.0
    return np.array([even(lang == k) if enough(lang == k) else shared_cut for k in range(model.votes.shape[1])])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", steps: int = 30_000, part_rows: int = PART_ROWS,
) -> ToxicityModel | None:
    """Learn from every labelled text: the classifier from four fifths of them, each language's cut-off from the rest.

    Each text is seen about ``steps`` / texts times, 6 to 40.  ``lang`` only sorts the texts from which the words
    of each language are learned.  Rows with a null label or text teach nothing; without any labelled text there
    is no model.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max("toxic").cast("double").alias("toxic"))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(key, text).alias("place"), F.col(lang).alias("lang"), F.col(text).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in ("key", "place", "lang")} | {"words": Texts.packed(batch["text"])})

    # Texts without a label stay where they are; the others move once, as numbers, to the task that trains on them.
    schema = rows.drop("text").withColumn("words", F.lit("").cast("binary")).schema
    parts = max(1, -(-labels.count() // part_rows))
    texts = with_keys(rows, labels, "key").mapInArrow(pack, schema).repartition(parts, "key")
    texts = texts.join(labels.repartition(parts, "key").hint("merge"), "key").drop("key").sortWithinPartitions("place", "lang").checkpoint()
    count = texts.count()
    if not count:
        return None
    held = F.pmod("place", F.lit(5)) == 0
    model = _train(texts.where(~held) if count > 50 else texts, int(np.clip(steps // count, 6, 40)) // ROUNDS)
    model.votes = _word_votes(texts)
    model.cuts = _cuts(texts.where(held), model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row, from its text alone.

    Null and empty texts are scored like a text without words; without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = model.scores(Texts.of(batch[text])) if model else np.zeros(len(batch))
            new = {"score": pa.array(scores, pa.float64()), "predicted": pa.array((scores >= 0.5).astype(np.int32))}
            yield pa.RecordBatch.from_pydict({k: batch[k] for k in batch.schema.names} | new)

    schema = docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return docs.mapInArrow(predict, schema)


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents teaches nothing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text"), model).drop("text")
