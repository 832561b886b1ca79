"""Layout, scan and join diagnostic jobs over the query log and brokerage tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import layout as lay
from ledgerlens.operators.dedup import landed_queries
from ledgerlens.session import run_dir
from ledgerlens.sources.tables import Tables, query_log

LOOKUP_COLUMNS = ["query_id", "start_time", "user_name", "warehouse_name", "execution_time", "loaded_at"]


def key_skew(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Users that dominate the query log, estimated from a 1% Bernoulli sample."""
    return lay.key_skew(Tables(spark, root).query_history, "user_name", fraction, seed)


def approx_distinct_users(spark: SparkSession, root: str, landed: str | None = None) -> DataFrame:
    """Query count and distinct users per pool and start date, both exact."""
    q = landed_queries(query_log(spark, root, landed)).where(F.col("warehouse_name").isNotNull())
    return lay.distinct_by(
        q, [F.col("warehouse_name"), F.to_date("start_time").alias("start_date")], "user_name", "distinct_users"
    )


def selective_scans(spark: SparkSession, root: str, landed: str | None = None) -> DataFrame:
    """Range, point, IN-list, combined and recent-window lookup counts."""
    return lay.selective_scans(query_log(spark, root, landed))


def prefiltered_join(spark: SparkSession, root: str) -> DataFrame:
    """April 2025 trades joined to MARGIN accounts, both filtered first."""
    t = Tables(spark, root)
    april = (F.col("trade_date") >= F.lit(dt.date(2025, 4, 1))) & (F.col("trade_date") < F.lit(dt.date(2025, 5, 1)))
    dim = t.brokerage_accounts.select("account_id", "account_type").distinct()
    return lay.prefiltered_join(t.trades, dim, april, F.col("account_type") == "MARGIN", "account_id").select(
        "trade_id", "account_id", "account_type", "trade_date", "notional"
    )


def cluster_layout_write(spark: SparkSession, root: str, target: str | None = None, files: int | None = None) -> DataFrame:
    """Rewrite the query log ordered by start time with a bloom filter on query id; returns the stored rows."""
    path = target or f"{run_dir(spark, 'cluster_layout')}/query_history"
    lay.cluster_write(Tables(spark, root).query_history, path, ["start_time"], ["query_id"], files)
    return spark.read.parquet(path).select(*LOOKUP_COLUMNS)


def clustering_depth(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    """Clustering quality on start_time of two stored layouts of the query log.

    The log is written once spread by query id (no order) and once clustered
    by start time; per layout the result lists file count, mean overlaps,
    mean and max depth, and the row and file share of the most frequent user
    (how much a point lookup on it could skip).
    """
    base = run_dir(spark, "clustering_depth")
    log = Tables(spark, root).query_history
    (log.repartition(files, "query_id") if files else log.repartition("query_id")).write.parquet(f"{base}/by_query_id")
    lay.cluster_write(log, f"{base}/by_start_time", ["start_time"], ["query_id"], files)
    parts = []
    for layout in ("by_query_id", "by_start_time"):
        lay.file_profile(spark.read.parquet(f"{base}/{layout}"), "start_time", "user_name").write.parquet(f"{base}/{layout}_profile")
        profile = spark.read.parquet(f"{base}/{layout}_profile")
        depth = lay.clustering_depth(lay.profile_ranges(profile))
        spread = lay.value_shares(profile, "user_name").orderBy(F.col("rows").desc(), "user_name").limit(1)
        hot = spread.select(F.lit("hot_value_row_share").alias("metric"), F.col("row_share").alias("value")).unionByName(
            spread.select(F.lit("hot_value_file_share").alias("metric"), F.col("file_share").alias("value"))
        )
        parts.append(depth.unionByName(hot).select(F.lit(layout).alias("layout"), "metric", "value"))
    return parts[0].unionByName(parts[1])
