"""Token ids as Parquet files for training, in the order of the documents.

Ids are dictionary-encoded list columns; keys, lengths and offsets are delta-encoded.  Row groups and
pages are small enough for page indexes to serve reads of single documents or of offsets alone.  Each
file covers a range of keys and stores where its own documents start, so the place of a document in the
whole sequence needs only one total per file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.bpe_lexicon import tokenizer_file
from ledgerlens.llm.pretokens import PieceTable, encode_texts
from ledgerlens.session import run_dir

#: Follows every document.
END = 0

#: Version 2 pages delta-encode integers that have no dictionary.
PARQUET = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}

_tables: dict[int, tuple[PieceTable, dict[str, int]]] = {}


def _table(stored: str) -> tuple[PieceTable, dict[str, int]]:
    """This worker's encoder; it asks the tokenizers library once for each distinct piece."""
    key = zlib.crc32(stored.encode())
    if key not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(stored)
        special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        encode = lambda words: [e.ids for e in library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        _tables[key] = (PieceTable(encode), special)
    return _tables[key]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> str:
    """Encode every text, end it with ``END`` and write the ids to a new folder by ascending key.

    ``tokenizer`` is a file that the tokenizers library reads, on the driver.  Columns: the key, ``ids``,
    ``n_tokens`` and ``file_start`` (ids before the document in its file).  Null texts are one end id;
    null keys come first; repeated keys stay in one file.  Vocabularies may have up to 65,536 ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, special = _table(shared.value)
        before = 0
        for whole in batches:
            for k in range(0, len(whole), 1000):
                batch = whole.slice(k, 1000)
                flat, begin = encode_texts(batch[text], table, special)
                flat = np.insert(flat, begin[1:], END)
                begin = begin + np.arange(len(begin))
                yield pa.RecordBatch.from_pydict(
                    {
                        key: batch[key],
                        "ids": pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(flat, pa.int32())),
                        "n_tokens": pa.array(np.diff(begin), pa.int64()),
                        "file_start": pa.array(begin[:-1] + before, pa.int64()),
                    }
                )
                before += int(begin[-1])

    rows = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    schema = docs.select(key, F.array().cast("array<int>").alias("ids"), F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("file_start")).schema
    rows.mapInArrow(encode, schema).write.options(**PARQUET).parquet(path)
    return path


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Key, ``start`` in the whole sequence, ``n_tokens`` and ``ids`` of every stored document."""
    stored = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_name"))
    files = stored.groupBy("_file").agg(F.min(key).alias("least"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.asc_nulls_first("least")).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(files), "_file").select(key, (F.col("_before") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def with_checksums(index: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, begin = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(begin[:-1], begin[1:])]
            rest = {c: batch[c] for c in batch.schema.names if c != "ids"}
            yield pa.RecordBatch.from_pydict(rest | {"ids_crc32": pa.array(sums, pa.int64())})

    return index.mapInArrow(check, index.drop("ids").withColumn("ids_crc32", F.lit(0).cast("long")).schema)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and tell where each document lies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = write_tokens(docs, run_dir(spark, "token-files"), tokenizer_file())
    return with_checksums(token_index(spark, path))
