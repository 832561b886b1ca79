"""Structured Streaming jobs: fresh order layers, latest state per key, revenue
windows, de-duplicated metering rollups and the landed query log.

Every job reads files as they arrive in a source folder (or glob) with a
declared schema, keeps its progress in a checkpoint folder and writes to
sinks that are exactly-once across restarts: file sinks for appends, and
``foreachBatch`` writes keyed by batch id (a replayed batch writes another
identical copy, never replacing one) for tables that are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.common import as_instant, as_wall_clock
from ledgerlens.operators.dedup import LOADED_DATE, ONCE, landed_queries, latest_per_key
from ledgerlens.operators.shop import clean_orders
from ledgerlens.session import run_dir
from ledgerlens.sources.sinks import filesystem, read_latest, version_dirs, write_table, write_version


# Files that a batch of the query log writes for each load date, at most.
FILES_PER_DATE = 4


@dataclass(frozen=True)
class Trigger:
    """When a stream runs: ``available_now`` drains what has arrived and stops;
    otherwise it runs every ``interval`` (the freshness goal, e.g. '60 seconds')."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval or "60 seconds")


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob), read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, trigger: Trigger, wait: bool):
    q = trigger.apply(writer).start()
    if wait:
        q.awaitTermination()
    return q


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> DataFrame | None:
    """The stored version with the highest batch id (below ``below`` if given)."""
    return read_latest(spark, base, below)


# ---------------------------------------------------------- order layers
def stream_orders(
    spark: SparkSession,
    source: str,
    schema: StructType,
    customers: DataFrame,
    target: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
):
    """Keep the staging and enriched order layers current as feed files arrive.

    Staging passes rows whose raw status is present and not exactly
    'returned', lower-casing the status; enrichment is a stream-static inner
    join to the latest row of each customer.  Both sinks are file sinks with
    their own checkpoints, so a restart neither loses nor repeats rows.
    """
    orders = file_stream(spark, source, schema)
    staged = clean_orders(orders)
    enriched = staged.join(customers.select("customer_id", "name", "region"), "customer_id", "inner").select(
        *[c for c in orders.columns], "name", "region"
    )
    queries = []
    for name, df in (("staging_orders", staged), ("enriched_orders", enriched)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{target}/{name}")
            .option("checkpointLocation", f"{target}/_checkpoints/{name}")
            .outputMode("append")
        )
        queries.append(_run(writer, trigger, wait))
    return queries


def stream_upsert(
    spark: SparkSession,
    source: str,
    schema: StructType,
    keys: Sequence[str],
    order: Sequence[Column],
    target: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
):
    """Keep the latest row per key across batches, as a base table and changes since.

    A batch writes only its own first row by ``order`` per key, as its version of the changes, so its cost
    follows the batch and not the table.  A replayed batch writes an identical copy; nothing is replaced.
    :func:`read_upserted` merges on read and :func:`fold_upserts` folds the changes into a new base.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(latest_per_key(batch, keys, order), f"{target}/changes", batch_id)

    writer = (
        file_stream(spark, source, schema)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{target}/_checkpoints/upsert")
    )
    return _run(writer, trigger, wait)


def _complete(spark: SparkSession, base: str) -> dict[int, str]:
    """One complete copy of each version under ``base``, oldest version first."""
    return {n: path for n, path, done in version_dirs(spark, base) if done}


def read_upserted(spark: SparkSession, target: str, schema: StructType, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The latest row of every key: the newest base merged with the changes written after it.

    A base is numbered by the last batch that it holds; a late, older row loses by ``order``.
    """
    folded, changes = _complete(spark, f"{target}/base"), _complete(spark, f"{target}/changes")
    last = max(folded, default=-1)
    paths = ([folded[last]] if folded else []) + [path for n, path in changes.items() if n > last]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    return rows if len(paths) == 1 else latest_per_key(rows, keys, order)


def fold_upserts(spark: SparkSession, target: str, schema: StructType, keys: Sequence[str], order: Sequence[Column]) -> None:
    """Write the merged table as the next base; run it once in a while, also beside the stream."""
    last = max(_complete(spark, f"{target}/changes"), default=-1)
    if last > max(_complete(spark, f"{target}/base"), default=-1):
        # Batches stored meanwhile may be in it already; they are merged again on read and change nothing.
        write_version(read_upserted(spark, target, schema, keys, order), f"{target}/base", last)


def stream_revenue(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    window: str = "1 hour",
    lateness: str = "2 hours",
    trigger: Trigger = Trigger(),
    wait: bool = True,
):
    """Tumbling revenue windows by order time that stop changing once old.

    Each order counts once, at the first captured state (by ``updated_at``, then ``ingested_at``,
    then amount) among its staged rows: those with a status other than exactly 'returned'.  The
    watermark trails the latest order time by ``lateness``; a window is emitted once, when the
    watermark passes its end, and rows arriving later for it are ignored.
    """
    orders = clean_orders(file_stream(spark, source, schema)).withColumn("event_ts", as_instant("order_ts"))
    state = F.struct("updated_at", "ingested_at", "amount")
    first = (
        orders.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", window).alias("hours"), "order_id")
        .agg(F.min(state).alias("first"))
    )
    windows = first.groupBy(F.window(F.window_time("hours"), window).alias("w")).agg(
        F.count("*").alias("orders"), F.sum("first.amount").alias("revenue")
    ).select(
        as_wall_clock(F.col("w.start")).alias("window_start"),
        as_wall_clock(F.col("w.end")).alias("window_end"),
        "orders",
        "revenue",
    )
    writer = (
        windows.writeStream.format("parquet")
        .option("path", f"{target}/hourly_revenue")
        .option("checkpointLocation", f"{target}/_checkpoints/hourly_revenue")
        .outputMode("append")
    )
    return _run(writer, trigger, wait)


def stream_metering_rollup(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
):
    """Daily credits per service from streamed metering, counting each hour once.

    ``dropDuplicates`` on (entity_id, start_time) keeps seen hours in the
    state store across batches, so a re-delivered hour adds nothing; the
    daily aggregate is maintained as streaming state and each batch writes
    the complete result (one row per day and service) as version ``v<n>``.
    """
    rows = (
        file_stream(spark, source, schema)
        .select("entity_id", "start_time", "service_type", "credits_used")
        .dropDuplicates(["entity_id", "start_time"])
    )
    daily = rows.groupBy(F.to_date("start_time").alias("usage_date"), "service_type").agg(
        F.sum("credits_used").alias("credits"), F.count("*").alias("hours")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{target}/daily", batch_id)

    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{target}/_checkpoints/daily")
    )
    return _run(writer, trigger, wait)


def stream_landing(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    trigger: Trigger = Trigger(),
    wait: bool = True,
):
    """Land raw query-log files into an append-only table with file provenance.

    Each delivery gains ``source_file`` and ``ingested_at`` and is stored under the date of its
    ``loaded_at``.  The file sink commits each batch once, so restarts and replays add nothing.
    Reports rely on a statement being loaded no earlier than it starts and ends to read only the
    dates they need; the few rows that break this are stored without a date, and always read.
    """
    early = F.greatest("start_time", "end_time") > F.col("loaded_at")
    rows = file_stream(spark, source, schema).select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"),
        F.when(~early, F.to_date("loaded_at")).alias(LOADED_DATE),
    )
    # A batch writes few files for each date, however many tasks read it.
    rows = rows.repartition(LOADED_DATE, F.pmod(F.xxhash64("query_id"), F.lit(FILES_PER_DATE)))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(LOADED_DATE)
        .option("path", f"{target}/landed")
        .option("checkpointLocation", f"{target}/_checkpoints/landing")
        .outputMode("append")
    )
    return _run(writer, trigger, wait)


def landed_deliveries(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Every landed delivery, with provenance and the date it is stored under; or what :func:`store_once` kept."""
    stored = StructType(list(schema.fields)).add("source_file", "string").add("ingested_at", "timestamp_ntz").add(LOADED_DATE, "date")
    fs, once = filesystem(spark, f"{target}/once")
    if fs.exists(once):
        return spark.read.schema(stored).parquet(f"{target}/once").withColumn(ONCE, F.lit(True))
    return spark.read.schema(stored).parquet(f"{target}/landed")


def landed_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The landed table with each query id once: its latest delivery."""
    return landed_queries(landed_deliveries(spark, target, schema)).drop(LOADED_DATE)


def store_once(spark: SparkSession, target: str, schema: StructType) -> str:
    """Store the landed log with each query id once, so that many reports needn't each de-duplicate it.

    Returns a new folder that reports take as their ``landed`` log.
    """
    folder = run_dir(spark, "landed_once")
    once = landed_queries(landed_deliveries(spark, target, schema))
    spread = once.repartition(LOADED_DATE, F.pmod(F.xxhash64("query_id"), F.lit(FILES_PER_DATE)))
    write_table(spread, f"{folder}/once", partition_by=[LOADED_DATE])
    return folder
