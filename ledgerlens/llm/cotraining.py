"""Quality classifier by co-training: the text and the page's metadata teach each other.

One logistic model sees hashed words, the other hashed metadata (source, language, size).  In each round
both score every unlabelled document, and each labels those that it is surest of, for the other to learn
from.  Both are then calibrated on held-back labels and combined with weights that show how much each is worth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.arrays import Words
from ledgerlens.llm.language_id import fold
from ledgerlens.session import run_dir

BITS = 15

#: Labelled documents of each class that take part in training, at most.
LABELLED_ROWS = 1500

ROUNDS = 4

#: Documents of each class that a model labels for the other in a round, as a share of the labelled ones.
SHARE = 0.1

#: How often a model must be right about the held-back labels that it is surest of, to label for the other.
TRUST = 0.8

METADATA = ("source", "lang", "n_chars")


@dataclass
class View:
    """A logistic model of the mean weight of a document's features."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))
    bias: float = 0.0

    def margins(self, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0.0], np.cumsum(self.weights[features])))
        return (total[begin[1:]] - total[begin[:-1]]) / np.maximum(np.diff(begin), 1) + self.bias

    def fit(self, features: np.ndarray, begin: np.ndarray, rows: np.ndarray, truth: np.ndarray, steps: int = 80, rate: float = 1.0) -> None:
        """Full-batch Adagrad from zero; both classes weigh the same."""
        size = np.diff(begin)[rows]
        at = np.arange(int(size.sum())) + np.repeat(begin[rows] - np.cumsum(size) + size, size)
        pairs, times = np.unique(np.repeat(np.arange(len(rows)), size) << BITS | features[at], return_counts=True)
        own, row = pairs & ((1 << BITS) - 1), pairs >> BITS
        weight = np.where(truth == 1, 0.5 / max(truth.sum(), 1), 0.5 / max((1 - truth).sum(), 1))
        self.weights, self.bias = np.zeros(1 << BITS), 0.0
        seen, seen_bias = np.full(1 << BITS, 1e-8), 1e-8
        share = 1 / np.maximum(size, 1)
        for _ in range(steps):
            margin = np.bincount(row, self.weights[own] * times, len(rows)) * share + self.bias
            error = weight * (1 / (1 + np.exp(-margin)) - truth)
            slope = np.bincount(own, (error * share)[row] * times, 1 << BITS) + 1e-7 * self.weights
            seen += slope**2
            seen_bias += error.sum() ** 2
            self.weights -= rate * slope / np.sqrt(seen)
            self.bias -= 0.1 * rate * error.sum() / seen_bias**0.5


@dataclass
class QualityModel:
    text: View
    metadata: View
    mix: np.ndarray  # weight of each view's margin, and a constant

    def scores(self, text: tuple, metadata: tuple) -> np.ndarray:
        both = self.mix[0] * self.text.margins(*text) + self.mix[1] * self.metadata.margins(*metadata) + self.mix[2]
        return 1 / (1 + np.exp(-np.clip(both, -30, 30)))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, where a word counts again by its first byte."""
    words = Words(column, stem=1)
    both = np.stack((words.hashes, words.stems), axis=1).ravel() >> np.uint64(64 - BITS)
    last = words.data[np.maximum(words.ends - 1, 0)].astype(np.int64) if len(words.ends) else np.zeros(0, np.int64)
    return np.stack((both[::2].astype(np.int64), both[1::2].astype(np.int64), last), axis=1).ravel(), words.first * 3


def metadata_features(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """One bucket for each metadata column; numbers count by their power of two."""
    columns = []
    for name in METADATA:
        values = batch[name].to_pylist()
        plain = [f"{name}={int(v).bit_length() if isinstance(v, (int, float)) and v == v else v}" for v in values]
        hashed = Words(pa.array([p.replace(" ", "_") for p in plain], pa.large_string())).hashes
        columns.append((hashed >> np.uint64(64 - BITS)).astype(np.int64))
    return np.stack(columns, axis=1).ravel(), np.arange(len(batch) + 1) * len(METADATA)


def _calibrate(margins: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic regression on the margins of both views, by Newton steps with a small penalty."""
    x, w = np.column_stack((margins, np.ones(len(truth)))), np.array([1.0, 0.1, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - truth) + 0.01 * w
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope), -2, 2)
    return w


def _trusted(margin: np.ndarray, good: np.ndarray) -> list[bool]:
    """Whether a view may label at its low and its high end.

    Either all of its margins are right often enough, or the fifth at that end is, both classes weighing the same.
    """
    if len(good) and np.mean((margin > 0) == good) >= TRUST:
        return [True, True]
    weight = np.where(good == 1, 1 / max((good == 1).sum(), 1), 1 / max((good == 0).sum(), 1))
    order, n = np.argsort(margin, kind="stable"), -(-len(margin) // 5)
    ends = ((order[:n], 0), (order[len(order) - n :], 1))
    return [bool(len(at)) and float(weight[at][good[at] == label].sum()) >= TRUST * float(weight[at].sum()) for at, label in ends]


def _features(rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = rows.combine_chunks()
    return [text_features(rows["text"].chunk(0)), metadata_features(rows)]


def train(sample: pa.Table, surest: Callable[[list[View], list[list[bool]], int, int], pa.Table], rounds: int = ROUNDS) -> QualityModel:
    """Co-train on rows of text, metadata and ``good`` (1 or 0).

    ``surest`` gets the views, the ends (bad, good) at which each may teach, how many documents to label at
    each end and the round; it returns rows of text, metadata, ``view`` (the one that labels) and ``good``.
    """
    views, data = [View(), View()], _features(sample)
    good = np.array(sample["good"].to_pylist())
    labelled = np.arange(len(good))
    held = labelled[::4]
    known = [np.setdiff1d(labelled, held) for _ in views]
    for turn in range(rounds + 1):
        for view, own, rows in zip(views, data, known):
            view.fit(*own, rows, good[rows].astype(np.float64))
        if turn == rounds:
            break
        teaches = [_trusted(view.margins(*own)[held], good[held]) for view, own in zip(views, data)]
        few = int(SHARE * len(labelled))
        if not few or not any(map(any, teaches)):
            break
        more = surest(views, teaches, few, turn)
        if not len(more):
            break
        data = [(np.concatenate((x, y)), np.concatenate((begin, then[1:] + begin[-1]))) for (x, begin), (y, then) in zip(data, _features(more))]
        teacher = more["view"].to_numpy()
        known = [np.concatenate((rows, len(good) + np.flatnonzero(teacher != k))) for k, rows in enumerate(known)]
        good = np.concatenate((good, more["good"].to_numpy()))
    margins = np.column_stack([view.margins(*own) for view, own in zip(views, data)])
    rows = held if len(held) else labelled
    return QualityModel(*views, _calibrate(margins[rows], good[rows].astype(np.float64)))


def _with_margins(docs: DataFrame, views: list[View], key: str) -> DataFrame:
    """Key, hash of the text, and both views' margins of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(views)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 2000):
                batch = whole.slice(k, 2000)
                both = [view.margins(*own) for view, own in zip(shared.value, (text_features(batch["text"]), metadata_features(batch)))]
                yield pa.RecordBatch.from_pydict({key: batch[key], "copy": batch["copy"], "margin_0": pa.array(both[0]), "margin_1": pa.array(both[1])})

    rows = docs.select(key, "text", *METADATA, F.xxhash64("text").alias("copy"))
    return rows.mapInArrow(score, rows.select(key, "copy", F.lit(0.0).alias("margin_0"), F.lit(0.0).alias("margin_1")).schema)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> QualityModel | None:
    """Learn from labelled samples, chosen by hash of the key, and from all documents without a label.

    ``labels`` has the key and ``quality``.  Without any label there is no model.  Rows with a null key,
    label or text teach nothing; of equal texts only one is labelled.
    """
    spark = docs.sparkSession
    docs = docs.select(key, "text", *METADATA).where(F.col(key).isNotNull() & F.col("text").isNotNull())
    labels = labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull()).groupBy(key).agg(F.min("quality").cast("int").alias("good"))
    order = (F.xxhash64(key), key)
    parts = [labels.where(F.col("good") == g).orderBy(*order).limit(LABELLED_ROWS) for g in (0, 1)]
    sample = docs.join(F.broadcast(parts[0].union(parts[1])), key).orderBy(*order, "text").toArrow()
    if not len(sample):
        return None
    base = run_dir(spark, "cotraining")
    taught: list[set] = [set(), set()]

    def surest(views: list[View], teaches: list[list[bool]], few: int, turn: int) -> pa.Table:
        free = _with_margins(docs, views, key).join(labels, key, "left_anti")
        free.groupBy("copy").agg(F.min(F.struct(key, "margin_0", "margin_1")).alias("one")).select("copy", "one.*").write.parquet(f"{base}/{turn}")
        free = spark.read.parquet(f"{base}/{turn}")
        chosen = []
        for k, ends in enumerate(teaches):
            margin = F.col(f"margin_{k}")
            for label in np.flatnonzero(ends).tolist():
                sure = free.where(margin > 0 if label else margin < 0).orderBy(margin.desc() if label else margin, "copy")
                # Those of earlier rounds can come first again.
                new = [r[0] for r in sure.select(key).limit(few + len(taught[k])).collect() if r[0] not in taught[k]][:few]
                taught[k].update(new)
                chosen += [(x, k, label) for x in new]
        schema = StructType([docs.schema[key]]).add("view", "integer").add("good", "integer")
        rows = docs.join(F.broadcast(spark.createDataFrame(chosen, schema)), key)
        return rows.orderBy(*order, "view", "text").toArrow()

    return train(sample, surest)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``kept`` (from 0.5) to every row.

    Null texts are scored by their metadata; null metadata is a value of its own.  Without a model every
    row is kept with a score of 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for k in range(0, len(whole), 2000):
                batch = whole.slice(k, 2000)
                scores = model.scores(text_features(batch["text"]), metadata_features(batch)) if model else np.full(len(batch), 0.5)
                new = {"score": pa.array(scores, pa.float64()), "kept": pa.array(scores >= 0.5)}
                yield pa.RecordBatch.from_pydict({c: batch[c] for c in batch.schema.names} | new)

    return docs.mapInArrow(predict, docs.withColumns({"score": F.lit(0.0), "kept": F.lit(True)}).schema)


def quality_score_report(spark, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents teaches nothing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *METADATA)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    return score_quality(docs.select("doc_id", held_out, "text", *METADATA), model).drop("text", *METADATA)
