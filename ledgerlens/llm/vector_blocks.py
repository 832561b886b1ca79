"""Vectors in packed blocks, so that some rows can be searched against all rows.

A block is one row that holds some thousand rows as an Arrow stream.  Blocks have one size, whatever
the keys and values in them, and a task holds one pair of them at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F


def whole(vector: str) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, good)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not (np.diff(column.offsets.to_numpy()) * len(column) == len(values)).all():
        raise ValueError("vectors differ in length")
    return values.reshape(len(column), -1)


def packed(rows: DataFrame, size: int, prepare: Callable[[pa.Table], pa.Table] = lambda table: table) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` rows (``block`` from 0, ``rows``), and how many they are.

    ``prepare`` may order a block's rows or add columns to them.
    """
    blocks = max(1, -(-rows.count() // size))

    def pack(batches):
        if found := list(batches):
            table = prepare(pa.Table.from_batches(found))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            yield pa.RecordBatch.from_pydict({"block": pa.array([TaskContext.get().partitionId()], pa.int32()), "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return rows.repartition(blocks).mapInArrow(pack, "block int, rows binary"), blocks


def unpacked(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def paired(asking: DataFrame, stored: DataFrame, blocks: int, search: Callable[[pa.Table, pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``search`` finds for each block of ``asking`` in each of the ``blocks`` stored ones.

    The asking side is sent to every stored block, which itself moves once.  Both sides are shuffled: copies for
    every block grow with the product of both sides, too much to gather in one place for a broadcast.
    """
    sent = asking.select(F.col("rows").alias("asking"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def each(batches):
        for batch in batches:
            for asking, rows in zip(batch["asking"], batch["rows"]):
                yield search(unpacked(asking), unpacked(rows))

    return sent.join(stored.hint("merge"), "block").select("asking", "rows").mapInArrow(each, schema)


def first_of_each(who: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of each ``who``: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, who))
    begin = np.flatnonzero(np.diff(who[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begin, np.diff(begin, append=len(order)))
    return order[rank < k]
