"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three characters fall into hashed buckets.  Document frequencies come from every
text that may be learned from; the weights are trained with the follow-the-regularised-leader rule
and elastic-net penalties on a bounded sample of different texts for each language, and a temperature fitted on held-back rows of it makes
the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.arrays import pieces, text_bytes

#: Hash buckets of the n-grams; bucket 0 stays empty.
BITS = 14

#: Different texts that the weights are trained on (a fixed choice by hash of the text).  Languages share
#: them equally, what rare ones leave goes to the others, and each may have ``LEAST_ROWS`` in any case.
TRAINING_ROWS = 4000
LEAST_ROWS = 100

UNKNOWN = "und"

_LETTER = np.full(256, 32, np.uint32)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character (other ASCII than letters is a space) and its byte's place."""
    value = _LETTER[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        code = data[lead].astype(np.uint32)
        padded = np.concatenate((data, np.zeros(3, np.uint8)))
        for k in (1, 2, 3):
            after = padded[lead + k]
            code = np.where((after & 0xC0) == 0x80, code * np.uint32(64) + (after & 63), code)
        value[lead] = code
    place = np.flatnonzero((data & 0xC0) != 0x80)
    return value[place], place


def bucket_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number and how often each bucket's n-grams occur in it (none for empty texts)."""
    data, offsets = text_bytes(column)
    rest: tuple[int, np.ndarray] | None = None
    for low, high in pieces(data, offsets):
        chars, place = _characters(data[low:high])
        first = int(np.searchsorted(offsets, low, "right")) - 1
        last = int(np.searchsorted(offsets, high, "left"))
        cuts = np.searchsorted(place, np.clip(offsets[first : last + 1] - low, 0, high - low))
        grams = np.zeros((len(chars), 3), np.int64)
        value = np.zeros(len(chars), np.uint32)
        for k in range(3):
            n = len(chars) - k
            value[:n] = (value[:n] + chars[k:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            grams[:n, k] = (value[:n] ^ (value[:n] >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
            ends = cuts[1:][cuts[1:] > cuts[:-1]]
            for back in range(1, k + 1):  # n-grams don't reach into the next text
                grams[np.maximum(ends - back, 0), k] = 0
        for i in range(first, last):
            counts = np.bincount(grams[cuts[i - first] : cuts[i - first + 1]].ravel(), minlength=1 << BITS)
            if rest and rest[0] == i:
                counts = counts + rest[1]
            elif rest:
                yield rest
            rest = (i, counts)
    if rest:
        yield rest


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # languages x buckets
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts[0] = 0
        at = np.flatnonzero(counts)
        value = np.log1p(counts[at]) * self.idf[at]
        return at, value / max(1e-9, float(np.sqrt(value @ value)))

    def scores(self, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        logits = self.weights[:, at] @ value / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()


def train(texts: pa.Array, languages: list[str], idf: np.ndarray, epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 1.0) -> LanguageModel:
    """Per-coordinate follow-the-regularised-leader; a fifth of the texts set the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, idf, np.zeros((len(names), 1 << BITS)))
    rows = [(*model.features(counts), names.index(languages[i])) for i, counts in bucket_counts(texts)]
    held, rows = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value, truth = rows[i]
            zi, ni = z[:, at], n[:, at]
            w = -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((1 + np.sqrt(ni)) / rate + l2)
            logits = w @ value
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[truth] -= 1
            slope = error[:, None] * value
            more = ni + slope**2
            z[:, at] = zi + slope - (np.sqrt(more) - np.sqrt(ni)) / rate * w
            n[:, at] = more
    model.weights = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    def loss(t: float) -> float:
        model.temperature = t
        return -sum(float(np.log(model.scores(at, value)[truth] + 1e-12)) for at, value, truth in held)

    model.temperature = min((0.02 * 1.25**k for k in range(25)), key=loss)
    return model


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(1 << BITS, np.int64), 0
    for batch in batches:
        for _, counts in bucket_counts(batch["text"]):
            total += counts > 0
            texts += 1
    total[0] = texts
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(1 << BITS), pa.int32()), "texts": pa.array(total)})


def _rows_each(counts: list[int], total: int) -> int:
    """The most rows that a language may have, so that all together have ``total`` or all that there are."""
    each = total
    for k, n in enumerate(sorted(counts)):
        each = total // (len(counts) - k)
        if n > each:
            break
        total -= n
    else:
        each = max(counts, default=0)
    return max(each, LEAST_ROWS)


def fit_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from rows of ``text`` and ``lang``; rows with a null in either teach nothing."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = labelled.select("text").mapInArrow(_frequencies, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    texts = np.zeros(1 << BITS)
    for row in found:
        texts[row["bucket"]] = row["texts"]
    keyed = labelled.where("text <> ''").withColumn("copy", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in keyed.select("lang", "copy").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    each = _rows_each(list(counts.values()), training_rows)
    # Narrow the choice by hash first, so only about as many texts of a language as it may have are gathered.
    reach = [(lang, int(min(1.0, 1.2 * (each + 200) / n) * 2**31)) for lang, n in counts.items()]
    reached = F.broadcast(labelled.sparkSession.createDataFrame(reach, "lang string, reach long"))
    near = keyed.join(reached, "lang").where(F.shiftrightunsigned("copy", 33) <= F.col("reach"))
    sample = near.groupBy("lang", "copy").agg(F.min("text").alias("text")).toArrow()
    sample = sample.append_column("place", pa.compute.shift_right(sample["copy"].cast(pa.uint64(), safe=False), pa.scalar(33, pa.uint64())))
    sample = sample.sort_by([("place", "ascending"), ("copy", "ascending"), ("lang", "ascending")])
    taken: dict[str, int] = {}
    chosen = []
    for lang in sample["lang"].to_pylist():
        taken[lang] = taken.get(lang, 0) + 1
        chosen.append(taken[lang] <= each)
    sample = sample.filter(pa.array(chosen, pa.bool_())).combine_chunks()
    idf = np.log((1 + texts[0]) / (1 + texts)) + 1
    return train(sample["text"].chunk(0), sample["lang"].to_pylist(), idf)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, from the whole text.

    A null text or one without letters gets ``und`` and 0, and so does every text without a model.
    Repeated rows are each answered; other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            for i, counts in bucket_counts(batch[text]) if model else ():
                at, value = model.features(counts)
                if not _has_letter(batch[text][i].as_py()):
                    continue
                odds = model.scores(at, value)
                names[i], scores[i] = model.languages[int(odds.argmax())], float(odds.max())
            yield pa.RecordBatch.from_pydict({k: batch[k] for k in batch.schema.names} | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def fold(key: str, folds: int) -> Column:
    """Which of so many folds a row belongs to, by its key alone."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def language_report(spark, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents teaches nothing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    rows = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return identify_languages(rows, model).drop("text")
