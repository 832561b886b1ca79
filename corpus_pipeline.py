"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact and encode.

Each stage takes the documents that the one before it kept, and is stored before the next one reads it.
All stages but the last return the columns of the documents, also where these have other columns than
expected or columns with names that an operator uses itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm.bpe_lexicon import encode_and_decode, tokenizer_file
from ledgerlens.llm.decontamination import find_contamination, remove_spans
from ledgerlens.llm.jaccard_join import near_duplicates
from ledgerlens.llm.key_bitmap import with_keys
from ledgerlens.llm.quality_ratio import judge_quality, trusted_documents
from ledgerlens.llm.secrets_scan import redact_secrets, scan_secrets
from ledgerlens.session import run_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Key and text, with all other columns in one."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents again; ``n_chars`` follows the text."""
    value = lambda c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c)
    out = rows.select(*map(value, docs.columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the text counts or the n-gram ratio reject."""
    judged = judge_quality(_keyed(docs), trusted_documents(spark, folder))
    # The row number keeps the filter behind the verdict; moved before it, every count would be computed again.
    verdict = F.col("quality.kept") & (F.monotonically_increasing_id() >= 0)
    return _restored(judged.withColumn("_kept", verdict).where("_kept"), docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Rows are told apart by id and text together, so different texts with one id, or without any, all stay.
    A document without an id gives way to a near copy that has one.
    """
    # Two hashes of the text, as many rows can lack an id.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_1"), F.hash("text").alias("text_2"))
    rows = docs.select(row.alias("_row"), "text", F.struct("*").alias("_document"))
    found = near_duplicates(rows, "_row").checkpoint()
    # Most rows have neither a copy nor a smaller head, and stay where they are.
    copies = found.groupBy("_row").agg(F.count("*").alias("n"), F.min("component_id").alias("head")).where("n > 1 OR head <> _row")
    heads = found.where("component_id = _row").select("_row")
    kept = with_keys(rows, copies, "_row").join(heads, "_row", "left_semi").dropDuplicates(["_row"])
    return with_keys(rows, copies, "_row", present=False).unionByName(kept).select("_document.*")


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    found = find_contamination(_keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _restored(remove_spans(found), docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return _restored(redact_secrets(scan_secrets(_keyed(docs))), docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; returns ids, their number and checksums for every document."""
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer_file()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("secrets", secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
