"""Incremental refresh jobs over two snapshots of the shop feed, and refresh-log reports.

The earlier snapshot is everything ingested (orders) or updated (customers)
before 2025-03-01; the later one is the whole table.  Each job stores the
first result, refreshes it from the change set only, stores the refreshed
result and returns it read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.common import to_ts, ts_lit
from ledgerlens.operators import refresh as rf
from ledgerlens.operators import shop as sh
from ledgerlens.operators.dedup import latest_customers, latest_orders
from ledgerlens.session import run_dir
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import Tables

CUTOFF = dt.datetime(2025, 3, 1)
FROZEN_BEFORE = dt.date(2025, 2, 15)
AS_OF = "2025-05-01 00:00:00"


def order_snapshots(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> tuple[DataFrame, DataFrame]:
    orders = Tables(spark, root).shop_orders
    old = latest_orders(orders.where(F.col("ingested_at") < ts_lit(cutoff)))
    return old, latest_orders(orders)


def customer_snapshots(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> tuple[DataFrame, DataFrame]:
    customers = Tables(spark, root).shop_customers
    old = latest_customers(customers.where(F.col("updated_at") < ts_lit(cutoff)))
    return old, latest_customers(customers)


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    return spark.read.parquet(write_table(df, path))


def _stored(spark: SparkSession, snapshots: tuple[DataFrame, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """Both snapshots read back from storage, so that later steps don't compute them again."""
    old, new = snapshots
    return _store(spark, old, f"{path}/old"), _store(spark, new, f"{path}/new")


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts and deletes between the earlier and later order-state snapshots."""
    old, new = order_snapshots(spark, root)
    return rf.snapshot_changes(old, new)


def refresh_rowwise(spark: SparkSession, root: str) -> DataFrame:
    """Staging refreshed from the change set only; equals staging of the new snapshot."""
    base = run_dir(spark, "refresh_rowwise")
    old, new = _stored(spark, order_snapshots(spark, root), f"{base}/orders")
    stored = _store(spark, sh.clean_orders(old), f"{base}/v1")
    changes = _store(spark, rf.snapshot_changes(old, new), f"{base}/changes")
    return _store(spark, rf.refresh_rowwise(stored, changes, sh.clean_orders), f"{base}/v2")


def refresh_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value refreshed by recomputing only touched customers."""
    base = run_dir(spark, "refresh_by_key")
    old, new = _stored(spark, order_snapshots(spark, root), f"{base}/orders")
    stored = _store(spark, sh.customer_ltv(sh.clean_orders(old)), f"{base}/v1")
    changes = _store(spark, rf.snapshot_changes(old, new), f"{base}/changes")
    refreshed = rf.refresh_by_key(stored, sh.clean_orders(new), changes, ["customer_id"], sh.customer_ltv)
    return _store(spark, refreshed, f"{base}/v2")


def refresh_join(spark: SparkSession, root: str) -> DataFrame:
    """Enriched orders refreshed by re-joining only customers changed on either side."""
    base = run_dir(spark, "refresh_join")
    old, new = _stored(spark, order_snapshots(spark, root), f"{base}/orders")
    cold, cnew = _stored(spark, customer_snapshots(spark, root), f"{base}/customers")
    stored = _store(spark, sh.join_customers(sh.clean_orders(old), cold), f"{base}/v1")
    order_changes = _store(spark, rf.snapshot_changes(old, new), f"{base}/order_changes")
    cust_changes = _store(spark, rf.snapshot_changes(cold, cnew), f"{base}/customer_changes")
    refreshed = rf.refresh_join(
        stored, sh.clean_orders(new), cnew, order_changes, cust_changes, ["customer_id"], sh.join_customers
    )
    return _store(spark, refreshed, f"{base}/v2")


def _daily_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.to_date("order_ts").alias("order_date"), "region").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue")
    )


def _enriched_states(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    old, new = order_snapshots(spark, root)
    cold, cnew = customer_snapshots(spark, root)
    return sh.join_customers(sh.clean_orders(old), cold), sh.join_customers(sh.clean_orders(new), cnew)


def frozen_history_refresh(spark: SparkSession, root: str, frozen_before: dt.date = FROZEN_BEFORE) -> DataFrame:
    """Daily revenue per region whose days before the cutoff stay as first stored."""
    e_old, e_new = _enriched_states(spark, root)
    base = run_dir(spark, "frozen_history")
    frozen = rf.frozen_before("order_date", frozen_before)
    run1 = _store(spark, rf.refresh_frozen(None, _daily_revenue(e_old), frozen), f"{base}/run1")
    return _store(spark, rf.refresh_frozen(run1, _daily_revenue(e_new), frozen), f"{base}/run2")


def backfill_frozen(spark: SparkSession, root: str, frozen_before: dt.date = FROZEN_BEFORE) -> DataFrame:
    """Frozen days seeded from a history table that lacks the ``orders`` column."""
    e_old, e_new = _enriched_states(spark, root)
    history = _daily_revenue(e_old).select("order_date", "region", "revenue")
    fresh = _daily_revenue(e_new).select("order_date", "region", "revenue", "orders")
    return rf.backfill_frozen(history, fresh, rf.frozen_before("order_date", frozen_before))


def refresh_durations(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Seconds per successful refresh per table over 30 days."""
    return rf.refresh_durations(Tables(spark, root).refresh_history, to_ts(as_of))


def failed_refreshes(spark: SparkSession, root: str, as_of=AS_OF, span: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Failed refreshes in the span, with the alert flag."""
    return rf.failed_refreshes(Tables(spark, root).refresh_history, to_ts(as_of), span)


def freshness_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between successes and share of time within the freshness goal, per table."""
    return rf.freshness_attainment(Tables(spark, root).refresh_history)


def full_refresh_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tables recorded as fully refreshed, with reasons."""
    return rf.full_refresh_audit(Tables(spark, root).refresh_history)
