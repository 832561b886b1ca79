"""Shop order pipeline: staging, enrichment and marts over an order change feed.

The feed holds one row per captured status of an order.  Staging keeps rows
whose raw status is present and not exactly ``'returned'`` and lower-cases
the status; marts group the enriched latest state of each order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import trunc_ts
from ledgerlens.operators.dedup import latest_customers, latest_orders

ORDER_COLUMNS = ["order_id", "customer_id", "order_ts", "status", "amount", "updated_at", "ingested_at"]


def is_returned(status: Column) -> Column:
    """Exactly ``'returned'``: case and spaces matter, as the raw feed writes them."""
    return status == "returned"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop rows with a NULL or exactly-'returned' raw status; lower-case the rest."""
    kept = orders.where(F.col("status").isNotNull() & ~is_returned(F.col("status")))
    return kept.withColumn("status", F.lower("status"))


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest state of each order, staged, joined to each customer's latest row."""
    staged = clean_orders(latest_orders(orders))
    return join_customers(staged, latest_customers(customers))


def join_customers(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join to customers on ``customer_id`` adding name and region."""
    return staged.join(customers.select("customer_id", "name", "region"), "customer_id", "inner").select(
        "order_id", "customer_id", "order_ts", "status", "amount", "name", "region"
    )


def revenue_by_bucket(enriched: DataFrame, grain: str = "day", by_region: bool = True, bucket_name: str = "bucket") -> DataFrame:
    """Orders and revenue per hour or day, optionally per region (NULL its own group)."""
    if grain not in ("hour", "day"):
        raise ValueError(f"unknown grain {grain!r}")
    keys = [trunc_ts(grain, "order_ts").alias(bucket_name)]
    if by_region:
        keys.append(F.col("region"))
    return enriched.groupBy(*keys).agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))


def customer_ltv(staged: DataFrame) -> DataFrame:
    """Order count, lifetime value and last order time per customer."""
    return staged.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("amount").alias("lifetime_value"),
        F.max("order_ts").alias("last_order_ts"),
    )


def order_events(latest: DataFrame) -> DataFrame:
    """An ``order`` event per order and a ``refund`` event per returned order."""
    orders = latest.select(
        "order_id", "customer_id", F.lit("order").alias("event_type"), F.col("order_ts").alias("event_ts"), "amount"
    )
    refunds = latest.where(is_returned(F.col("status"))).select(
        "order_id",
        "customer_id",
        F.lit("refund").alias("event_type"),
        F.col("updated_at").alias("event_ts"),
        (-F.col("amount")).cast("decimal(12,2)").alias("amount"),
    )
    return orders.unionByName(refunds)


def running_total(latest: DataFrame, key: str = "customer_id", ts: str = "order_ts", value: str = "amount") -> DataFrame:
    """Cumulative ``value`` per ``key`` in ``ts`` order; equal timestamps share a total.

    One customer may place a large share of all orders, so the running sum is
    split by day: a window per (key, day) gives the within-day total, and a
    window over per-day sums (at most one row per key and day) gives the
    offset of everything before that day.
    """
    day = F.to_date(F.col(ts))
    rows = latest.withColumn("_day", day)
    within = F.sum(value).over(Window.partitionBy(key, "_day").orderBy(ts))
    daily = rows.groupBy(key, "_day").agg(F.sum(value).alias("_day_sum"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(key, "_day", F.sum("_day_sum").over(before).alias("_offset"))
    total = F.when(
        F.col("_within").isNull() & F.col("_offset").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0)))
    return (
        rows.withColumn("_within", within)
        .join(offsets, [key, "_day"], "left")
        .withColumn("running_total", total.cast("decimal(22,2)"))
        .select("order_id", key, ts, value, "running_total")
    )


def orders_without_refunds(orders: DataFrame) -> DataFrame:
    """Every raw row of orders that never had an exactly-'returned' row."""
    returned = orders.where(is_returned(F.col("status"))).select("order_id").distinct()
    return orders.join(returned, "order_id", "left_anti").select(*ORDER_COLUMNS)


def median_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact interpolated median of non-NULL ``value`` per ``key``.

    ``percentile`` keeps one counter per distinct value and merges them
    partially, so a key with many rows but few distinct values stays small.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(value).alias("orders"), F.percentile(F.col(value), 0.5).alias("median_amount"))
    )


def top_customers(staged: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` customers with the highest spend (NULL spend last), ties by id."""
    return (
        staged.groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("spend"))
        .orderBy(F.col("spend").desc_nulls_last(), "customer_id")
        .limit(n)
    )


def shared_projection(latest: DataFrame, columns: tuple[str, ...] = ("order_id", "order_ts", "status", "amount")) -> DataFrame:
    """Shareable extract: allowed columns only, rows with a positive amount."""
    return latest.where(F.col("amount") > 0).select(*columns)


def entitled_rows(enriched: DataFrame, entitlements: DataFrame, consumer: str | None = None) -> DataFrame:
    """Per-consumer extract limited to entitled regions, without personal columns.

    Entitlements are (consumer, region) rows and may repeat; they are reduced
    to distinct pairs first so a repeat never repeats an order.  The pairs
    are usually few; adaptive execution broadcasts them when their measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    ent = entitlements.select(
        F.col("consumer"), F.upper(F.trim(F.col("region"))).alias("region")
    ).distinct()
    if consumer is not None:
        ent = ent.where(F.col("consumer") == consumer)
    orders = enriched.select("order_id", F.upper(F.trim(F.col("region"))).alias("region"), "order_ts", "amount")
    return orders.join(ent, "region", "inner").select("consumer", "order_id", "region", "order_ts", "amount")


def sales_rollup(sales: DataFrame, n: int = 100, accuracy: int = 10000) -> DataFrame:
    """Count, revenue, mean and approximate p95 per product and month; top ``n`` by revenue."""
    return (
        sales.groupBy("product_id", F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("amount").alias("revenue"),
            F.avg("amount").cast("double").alias("avg_amount"),
            F.percentile_approx(F.col("amount").cast("double"), 0.95, accuracy).alias("p95_amount"),
        )
        .orderBy(F.col("revenue").desc(), "product_id", "month")
        .limit(n)
    )


def top_entities(sales: DataFrame, key: str, metric: str = "spend", n: int = 25) -> DataFrame:
    """Top ``n`` keys by total spend (``metric='spend'``) or by distinct buyers."""
    if metric == "spend":
        agg = F.sum("amount").alias("value")
    elif metric == "buyers":
        agg = F.count_distinct("customer_id").alias("value")
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return sales.groupBy(key).agg(agg).orderBy(F.col("value").desc(), key).limit(n)


def summary_table(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Grouped row count, sums and means of ``measures`` for serving."""
    aggs = [F.count("*").alias("rows")]
    for m in measures:
        aggs += [F.sum(m).alias(f"sum_{m}"), F.avg(m).alias(f"avg_{m}")]
    return df.groupBy(*keys).agg(*aggs)


def region_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines, quantity and net revenue per region of the customer; NULL where a link is missing.

    Lines are first summed per order, so the join to the orders moves one row per order
    and a key without an order is one row.  Each key of the other tables counts once.
    """
    once = lambda df, key, value: df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
    per_order = lines.groupBy("l_orderkey").agg(
        F.count("*").alias("order_lines"),
        F.sum("l_quantity").alias("quantity"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_paid"),
    )
    places = once(nations, "n_nationkey", "n_regionkey").join(
        once(regions, "r_regionkey", "r_name"), F.col("n_regionkey") == F.col("r_regionkey")
    )
    return (
        per_order.join(once(orders, "o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(once(customers, "c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .groupBy(F.col("r_name").alias("region"))
        .agg(
            F.sum("order_lines").alias("order_lines"),
            F.sum("quantity").cast("double").alias("total_quantity"),
            F.sum("net_paid").cast("double").alias("total_net_paid"),
        )
    )
