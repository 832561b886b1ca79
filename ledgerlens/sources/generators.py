"""Synthetic load generators for smoke and layout experiments.

Rows come from ``spark.range`` and seeded hashes, so generation is parallel
and repeatable; nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, salt: str, col: str = "id") -> Column:
    """A repeatable value in [0, 1) from a seeded 64-bit hash of the row id."""
    h = F.xxhash64(F.col(col), F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)


def generate_sales(spark: SparkSession, n: int, seed: int = 42, start: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """``n`` sales: sequential id, 5,000 customers, 500 products, one year of times,
    amounts from 0.01 to 1,000."""
    seconds = 365 * 24 * 3600
    return spark.range(1, n + 1).select(
        F.col("id").alias("sale_id"),
        (F.floor(_uniform(seed, "c") * 5000) + 1).cast("long").alias("customer_id"),
        (F.floor(_uniform(seed, "p") * 500) + 1).cast("long").alias("product_id"),
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=F.floor(_uniform(seed, "t") * seconds))).alias("sold_at"),
        (F.round(_uniform(seed, "a") * 999.99, 2) + 0.01).cast("decimal(12,2)").alias("amount"),
    )


def generate_orders(spark: SparkSession, n: int, seed: int = 42, start: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """``n`` orders over 730 days with zero-padded customer and SKU ids; statuses and
    event types are 1% rare values and otherwise split 70/30."""
    u = _uniform(seed, "s")
    v = _uniform(seed, "e")
    return spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        F.date_add(F.lit(start), F.floor(_uniform(seed, "d") * 730).cast("int")).alias("order_date"),
        F.concat(F.lit("CUST_"), F.lpad(F.floor(_uniform(seed, "c") * 100000).cast("string"), 6, "0")).alias("customer_id"),
        F.when(u < 0.01, "DISPUTED").when(u < 0.71, "COMPLETED").otherwise("PENDING").alias("status"),
        F.array(F.lit("NA"), F.lit("EU"), F.lit("APAC"), F.lit("LATAM"))[F.floor(_uniform(seed, "r") * 4).cast("int")].alias("region"),
        F.concat(F.lit("SKU_"), F.lpad(F.floor(_uniform(seed, "k") * 10000).cast("string"), 5, "0")).alias("product_sku"),
        F.when(v < 0.01, "FRAUD_CHECK").when(v < 0.71, "PURCHASE").otherwise("RETURN").alias("event_type"),
        (F.round(_uniform(seed, "a") * 999.99, 2) + 0.01).cast("decimal(12,2)").alias("amount"),
    )
