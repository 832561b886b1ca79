"""Shop order pipeline jobs: staging, latest state, enrichment and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import shop as sh
from ledgerlens.operators.dedup import latest_customers, latest_orders
from ledgerlens.session import run_dir
from ledgerlens.sources.sinks import write_table, write_version
from ledgerlens.sources.tables import Tables


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staging filter over every raw order row."""
    return sh.clean_orders(Tables(spark, root).shop_orders)


def latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: its latest captured state."""
    return latest_orders(Tables(spark, root).shop_orders)


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest staged orders with customer name and region."""
    t = Tables(spark, root)
    return sh.enrich_orders(t.shop_orders, t.shop_customers)


def revenue_by_bucket(spark: SparkSession, root: str, grain: str = "day", by_region: bool = True) -> DataFrame:
    """Orders and revenue per day (or hour), per region."""
    t = Tables(spark, root)
    return sh.revenue_by_bucket(sh.enrich_orders(t.shop_orders, t.shop_customers), grain, by_region)


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Order count, lifetime value and last order per customer from staged latest orders."""
    return sh.customer_ltv(sh.clean_orders(latest_orders(Tables(spark, root).shop_orders)))


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """Order and refund events from the latest order states."""
    return sh.order_events(latest_orders(Tables(spark, root).shop_orders))


def running_customer_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative spend per customer in order-time order."""
    return sh.running_total(latest_orders(Tables(spark, root).shop_orders))


def orders_without_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of orders that were never returned."""
    return sh.orders_without_refunds(Tables(spark, root).shop_orders)


def median_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact median order amount per customer."""
    return sh.median_by_key(latest_orders(Tables(spark, root).shop_orders), "customer_id", "amount")


def top_customers(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The customers with the highest spend."""
    return sh.top_customers(sh.clean_orders(latest_orders(Tables(spark, root).shop_orders)), n)


def shared_projection(spark: SparkSession, root: str) -> DataFrame:
    """Shareable order extract: allowed columns, positive amounts."""
    return sh.shared_projection(latest_orders(Tables(spark, root).shop_orders))


def shop_marts_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the staging, enriched, hourly revenue and lifetime value marts.

    Each layer is stored as a new version under ``target`` (never replacing
    an earlier one) and the next layer reads the stored one, which cuts
    lineage; a re-run on unchanged input stores the same rows again.
    Returns the stored hourly revenue by region.
    """
    t = Tables(spark, root)
    base = target or run_dir(spark, "shop_marts")
    staged = spark.read.parquet(write_version(sh.clean_orders(latest_orders(t.shop_orders)), f"{base}/staging_orders"))
    enriched = spark.read.parquet(
        write_version(sh.join_customers(staged, latest_customers(t.shop_customers)), f"{base}/enriched_orders")
    )
    hourly = write_version(sh.revenue_by_bucket(enriched, "hour", True, "hour"), f"{base}/hourly_revenue")
    write_version(sh.customer_ltv(staged), f"{base}/customer_ltv")
    return spark.read.parquet(hourly)


def region_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, quantity and net revenue per customer region, stored for serving."""
    t = Tables(spark, root)
    summary = sh.region_sales(t.lineitem, t.orders, t.customer, t.nation, t.region)
    return spark.read.parquet(write_table(summary, f"{run_dir(spark, 'region_sales_summary')}/summary"))
