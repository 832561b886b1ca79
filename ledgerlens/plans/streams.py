"""Streaming jobs over a folder of raw tables: each treats the table's files as
arriving input, drains them (``availableNow``) and returns the stored result.

Re-running with the same ``target`` resumes from the saved progress and
adds nothing for files already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.operators.dedup import latest_customers
from ledgerlens.session import run_dir
from ledgerlens.sources.tables import SCHEMAS, Tables
from ledgerlens.streaming import jobs as sj


def table_files(root: str, name: str) -> str:
    """Glob of a table's files in ``root`` (a file stream source needs a folder or glob)."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def shop_orders_stream(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    source: str | None = None,
    freshness: str | None = None,
) -> DataFrame:
    """Staging and enriched order layers kept current from the order feed; returns the enriched layer.

    By default the stream drains the files that have arrived and stops; with
    ``freshness`` (e.g. '60 seconds') it keeps running and triggers at that
    goal, and the returned DataFrame reads whatever the sink holds.
    """
    target = target or run_dir(spark, "shop_orders_stream")
    customers = latest_customers(Tables(spark, root).shop_customers)
    trigger = sj.Trigger() if freshness is None else sj.Trigger(available_now=False, interval=freshness)
    sj.stream_orders(
        spark, source or table_files(root, "shop_orders"), SCHEMAS["shop_orders"], customers, target, trigger, wait=freshness is None
    )
    enriched = StructType(
        SCHEMAS["shop_orders"].fields + [StructField("name", StringType()), StructField("region", StringType())]
    )
    return spark.read.schema(enriched).parquet(f"{target}/enriched_orders")


def order_state_upsert_stream(spark: SparkSession, root: str, target: str | None = None, source: str | None = None) -> DataFrame:
    """Latest state of every order maintained across streamed batches."""
    target = target or run_dir(spark, "order_state_upsert")
    order = [F.col("updated_at").desc(), F.col("ingested_at").desc()]
    table = (SCHEMAS["shop_orders"], ["order_id"], order)
    sj.stream_upsert(spark, source or table_files(root, "shop_orders"), *table, target)
    return sj.read_upserted(spark, target, *table)


def hourly_revenue_stream(
    spark: SparkSession, root: str, target: str | None = None, source: str | None = None, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly revenue windows emitted once the watermark passes them."""
    target = target or run_dir(spark, "hourly_revenue_stream")
    sj.stream_revenue(spark, source or table_files(root, "shop_orders"), SCHEMAS["shop_orders"], target, lateness=lateness)
    return spark.read.parquet(f"{target}/hourly_revenue")


def metering_stream_rollup(spark: SparkSession, root: str, target: str | None = None, source: str | None = None) -> DataFrame:
    """Daily credits and metered hours per service, each hour counted once across batches."""
    target = target or run_dir(spark, "metering_rollup")
    sj.stream_metering_rollup(spark, source or table_files(root, "metering_history"), SCHEMAS["metering_history"], target)
    return sj.latest_version(spark, f"{target}/daily")


def telemetry_landing(spark: SparkSession, root: str, target: str | None = None, source: str | None = None) -> DataFrame:
    """Land query-log files with provenance; returns each query id once (latest delivery)."""
    target = target or run_dir(spark, "telemetry_landing")
    schema = SCHEMAS["query_history"]
    sj.stream_landing(spark, source or table_files(root, "query_history"), schema, target)
    return sj.landed_table(spark, target, schema)
