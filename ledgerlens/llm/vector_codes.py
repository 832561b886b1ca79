"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted over all vectors in whole numbers, so every run gives the same ones.  The nearest
entry is found through a tree of split points.  Every split point keeps the least and the greatest
distance to the entries below each of its siblings; a query's distance to it then rules out whole
siblings.  Only what is surely farther is ruled out, and what is left is compared in whole numbers, so
ties always go to the first entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm.vector_blocks import matrix, whole
from ledgerlens.session import run_dir

#: Parts of a vector, entries for each, rounds of fitting, and whole numbers between 0 and 1.
PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Split points of a node; so few entries or fewer are compared one by one.
DEGREE = 4

#: Largest whole number of a component, so that squared distances fit into 64 bits.
LARGEST = 1 << 27

#: What a distance may be off by, as a share of it.
ROUNDING = 1e-12


def squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    gap = points - entry
    return (gap * gap).sum(axis=1)


class SplitTree:
    """Entries (rows of whole numbers) below split points that know how far each other's entries are."""

    def __init__(self, entries: np.ndarray, places: np.ndarray | None = None):
        self.entries = entries
        places = np.arange(len(entries)) if places is None else places
        self.splits, self.children = places, []
        if len(places) <= DEGREE:
            return
        # Each next split point is the entry farthest from those before it.
        near = squared(entries[places], entries[places[0]])
        chosen, owner = [0], np.zeros(len(places), np.int64)
        while len(chosen) < DEGREE and near.max() > 0:
            chosen.append(int(near.argmax()))
            away = squared(entries[places], entries[places[chosen[-1]]])
            owner[away < near] = len(chosen) - 1
            near = np.minimum(near, away)
        if len(chosen) == 1:  # all entries are equal, and the first of them wins
            self.splits = places[:1]
            return
        self.splits = places[chosen]
        rest = np.ones(len(places), bool)
        rest[chosen] = False
        for k in range(len(chosen)):
            if len(below := places[rest & (owner == k)]):
                away = np.sqrt([squared(entries[below], entries[s]) for s in self.splits])
                self.children.append((SplitTree(entries, below), away.min(axis=1), away.max(axis=1)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first of each point's nearest entries, and the squared distance to it."""
        best, place = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        self._search(points, np.arange(len(points)), best, place)
        return place, best

    def _search(self, points: np.ndarray, who: np.ndarray, best: np.ndarray, place: np.ndarray) -> None:
        away = np.empty((len(self.splits), len(who)))
        for k, split in enumerate(self.splits):
            found = squared(points[who], self.entries[split])
            better = (found < best[who]) | ((found == best[who]) & (split < place[who]))
            best[who[better]], place[who[better]] = found[better], split
            away[k] = np.sqrt(found)
        for child, nearest, farthest in self.children:
            gap = np.maximum(nearest[:, None] - away, away - farthest[:, None])
            unsure = ROUNDING * (farthest[:, None] + away)
            left = ((gap - unsure) <= np.sqrt(best[who]) * (1 + ROUNDING)).all(axis=0)
            if left.any():
                child._search(points, who[left], best, place)


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    values = np.floor(matrix(column) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // scale}")
    return values.astype(np.int64)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Entries by part, place and component, from rows of ``id`` and ``vector``.

    They start as the parts of the vectors with the least ids.  Each round moves an entry to the mean, rounded
    down, of the parts that are nearest to it.  A task sends one sum for each entry.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"]
    start = whole_numbers(first, scale)
    if start.shape[1] % parts:
        raise ValueError(f"{start.shape[1]} components don't make {parts} equal parts")
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    width = books.shape[2]

    for _ in range(rounds):

        def sums(batches, books=books):
            total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in filter(len, batches):
                values = whole_numbers(batch["vector"], scale).reshape(len(batch), parts, -1)
                for p in range(parts):
                    place, _ = SplitTree(books[p]).nearest(values[:, p])
                    np.add.at(total[p], place, values[:, p])
                    count[p] += np.bincount(place, minlength=books.shape[1])
            part, entry = np.nonzero(count)
            columns = {"part": part, "entry": entry, "n": count[part, entry]} | {f"sum_{i}": total[part, entry, i] for i in range(width)}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

        names = ["n", *(f"sum_{i}" for i in range(width))]
        found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{c} long" for c in ("part", "entry", *names)))
        books = books.copy()
        for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect():
            books[row["part"], row["entry"]] = [row[c] // row["n"] for c in names[1:]]
    return books


def encode_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> DataFrame:
    """``key``, ``label``, ``code``, ``error`` and ``codebooks_sha256`` of every whole vector.

    Components are multiplied by ``scale`` and rounded down.  ``code`` has two hexadecimal digits for each of
    the equal ``parts``; ``error`` is the squared distance to the coded vector.  The digest covers all codebook
    entries.  Vectors that are null, empty or hold a null or non-finite component are dropped; repeated rows,
    null keys and null labels stay.  An empty table gives no rows.  Vectors of different lengths, or with
    components too large for whole-number distances, raise an error.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits tell at most 256 entries apart")
    own = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label")).where(whole("vector"))
    books = fit_codebooks(own.select("id", "vector"), parts, entries, rounds, scale)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def codes(batches):
        trees = [SplitTree(book) for book in books]
        for batch in filter(len, batches):
            values = whole_numbers(batch["vector"], scale).reshape(len(batch), parts, -1)
            places, away = zip(*(tree.nearest(values[:, p]) for p, tree in enumerate(trees)))
            code = [bytes(row).hex() for row in np.column_stack(places).astype(np.uint8)]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "label": batch["label"], "code": pa.array(code), "error": pa.array(sum(away))})

    schema = own.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    for field in schema:
        field.nullable = True
    return own.mapInArrow(codes, schema).select(F.col("id").alias(key), F.col("label").alias(label), "code", "error", F.lit(digest).alias("codebooks_sha256"))


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and error, and the error of all vectors with its label."""
    stored = run_dir(spark, "vector_codes")
    encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).write.parquet(f"{stored}/codes")
    codes = spark.read.parquet(f"{stored}/codes")
    # Written apart, so that Spark knows the size of the sums and sends them to the codes if they are few.
    codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(f"{stored}/labels")
    labels = spark.read.parquet(f"{stored}/labels")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
