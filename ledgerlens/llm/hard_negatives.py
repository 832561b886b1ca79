"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Scores are inner products in whole numbers.  A block of vectors is scanned by columns, in the order of
the anchor's largest components.  After each few columns the least and greatest values of the others
bound what any vector can still reach; vectors that can't be among the results any more leave the scan,
so its last columns are read for few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.vector_blocks import first_of_each, matrix, packed, paired, whole
from ledgerlens.session import checkpoint_root

#: Positives of an anchor, negatives of each, and whole numbers between 0 and 1.
POSITIVES, NEGATIVES, SCALE = 5, 10, 256

#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 30, 90

#: Vectors in a stored block, anchors sent together, and columns read before vectors are dropped.
BLOCK, ANCHORS, STEP = 8192, 1024, 8


class Columns:
    """A block's vectors by component, with the least and the greatest value of each."""

    def __init__(self, stored: pa.Table):
        self.ids, self.labels = stored["id"].to_numpy(), stored["label"].to_numpy()
        self.values = np.ascontiguousarray(matrix(stored["vector"]).T)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)
        #: Components read, over all vectors and anchors.
        self.read = 0

    def first(self, anchor: np.ndarray, among: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, ids and scores of the first ``k`` vectors marked in ``among``."""
        left, score = self.scan(anchor, np.flatnonzero(among), windows, k)
        found = []
        for low, high in windows:
            inside = np.flatnonzero((score >= low) & (score <= high))
            ids = self.ids[left[inside]]
            best = first_of_each(np.zeros(len(inside), np.int64), score[inside], ids, k)
            found.append([(int(a), int(b)) for a, b in zip(ids[best], score[inside[best]])])
        return found

    def scan(self, anchor: np.ndarray, left: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of the places ``left`` that may be among the first ``k`` of a window, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack((anchor * self.least, anchor * self.most))[:, order]
        lowest = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        highest = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        score = np.zeros(len(left))
        for start in range(0, len(order), STEP):
            columns = order[start : start + STEP]
            self.read += len(columns) * len(left)
            score += anchor[columns] @ self.values[np.ix_(columns, left)]
            done = min(start + STEP, len(order))
            may = np.zeros(len(left), bool)
            for low, high in windows:
                inside = score[score + highest[done] <= high] + lowest[done]
                if len(inside) >= k:
                    low = max(low, np.partition(inside, len(inside) - k)[len(inside) - k])
                may |= (score + highest[done] >= low) & (score + lowest[done] <= high)
            left, score = left[may], score[may]
            if not len(left):
                break
        return left, score


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST, scale: int = SCALE,
) -> DataFrame:
    """For each anchor and positive: ``rank`` (from 1), ``negative_id`` and both scores of its hard negatives.

    A score is the inner product with the anchor of components multiplied by ``scale`` and rounded down.  An
    anchor's positives are the first ``positives`` rows with its label, by higher score, then smaller key.  The
    negatives of a positive are the first rows with other labels whose score is ``least`` to ``most`` percent
    of the positive's.  ``vectors`` and ``anchors`` have a whole-number ``key``, a ``vector`` of one length and a
    ``label``; other columns don't count.  Rows with a null key or label take no part, nor do vectors that are
    null, empty or hold a null or non-finite component.  Repeated rows are rows of their own; a key that
    anchors repeat is taken once, with its least label and vector.  Rows with an anchor's key are neither its
    positives nor its negatives.  Anchors without positives, and empty tables, give no rows.
    """
    checkpoint_root(vectors.sparkSession)
    columns = [F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    taking_part = lambda rows: rows.select(*columns).where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole("vector"))
    numbers = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    stored, blocks = packed(taking_part(vectors).withColumn("vector", numbers), BLOCK)
    stored = stored.checkpoint()
    asking = taking_part(anchors).withColumn("vector", numbers).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def same_label(asking: pa.Table, stored: pa.Table) -> pa.RecordBatch:
        block, anywhere, rows = Columns(stored), [(-np.inf, np.inf)], []
        for own, anchor, of in zip(asking["id"].to_pylist(), matrix(asking["vector"]), asking["label"].to_pylist()):
            for found, score in block.first(anchor, (block.labels == of) & (block.ids != own), anywhere, positives)[0]:
                rows.append((own, found, score))
        return _batch(("id", "positive_id", "positive_score"), rows)

    def other_labels(asking: pa.Table, stored: pa.Table) -> pa.RecordBatch:
        block, rows = Columns(stored), []
        for own, anchor, of, near in zip(asking["id"].to_pylist(), matrix(asking["vector"]), asking["label"].to_pylist(), asking["positives"].to_pylist()):
            windows = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in near]
            for p, negative in zip(near, block.first(anchor, (block.labels != of) & (block.ids != own), windows, negatives)):
                rows += [(own, p["positive_id"], p["positive_score"], found, score) for found, score in negative]
        return _batch(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), rows)

    near = paired(packed(asking, ANCHORS)[0], stored, blocks, same_label, "id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = packed(asking.join(near, "id").checkpoint(), ANCHORS)[0]
    found = paired(ready, stored, blocks, other_labels, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _batch(names: tuple[str, ...], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * len(names))], names)
