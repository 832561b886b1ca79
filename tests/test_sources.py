"""Scans, landing, generators, SQL functions and small marts."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from ledgerlens.functions.common import register_sql_functions
from ledgerlens.operators import shop as sh
from ledgerlens.sources.files import land_files, scan_window
from ledgerlens.sources.generators import generate_orders, generate_sales
from ledgerlens.sources.tables import SCHEMAS, read_table


def test_scan_window_pushes_filters(spark, small):
    q = read_table(spark, small, "query_history")
    df = scan_window(q, "start_time", dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1), {"warehouse_name": ["BI_DASHBOARD_WH"], "user_name": []})
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(start_time" in pushed and "warehouse_name" in pushed and "user_name" not in pushed
    assert df.where(F.col("warehouse_name") != "BI_DASHBOARD_WH").count() == 0


def test_land_files_adds_provenance(spark, small, scratch):
    src = os.path.join(scratch, "csv")
    read_table(spark, small, "brokerage_users").write.option("header", True).csv(src)
    landed = land_files(spark, src, "csv", SCHEMAS["brokerage_users"], dt.datetime(2025, 5, 1))
    assert landed.count() == read_table(spark, small, "brokerage_users").count()
    assert landed.where(F.col("source_file").contains("part-")).count() == landed.count()
    assert {r.ingested_at for r in landed.select("ingested_at").distinct().collect()} == {dt.datetime(2025, 5, 1)}


def test_generators_are_repeatable_and_in_range(spark):
    a = generate_sales(spark, 2000, seed=1)
    assert a.exceptAll(generate_sales(spark, 2000, seed=1)).count() == 0
    row = a.agg(F.min("customer_id"), F.max("customer_id"), F.min("amount"), F.max("amount"), F.count_distinct("sale_id")).collect()[0]
    assert row[0] >= 1 and row[1] <= 5000 and float(row[2]) >= 0.01 and float(row[3]) <= 1000 and row[4] == 2000
    o = generate_orders(spark, 5000, seed=3)
    shares = {r.status: r["count"] for r in o.groupBy("status").count().collect()}
    assert 0 < shares["DISPUTED"] < 150 and shares["COMPLETED"] > shares["PENDING"]
    assert o.agg(F.max(F.datediff("order_date", F.lit(dt.date(2023, 1, 1))))).collect()[0][0] < 730


def test_sales_marts(spark):
    sales = generate_sales(spark, 3000, seed=5)
    top = sh.top_entities(sales, "customer_id", "spend", 25).collect()
    assert len(top) == 25 and top[0].value >= top[-1].value
    buyers = sh.top_entities(sales, "product_id", "buyers", 5).collect()
    assert len(buyers) == 5
    rollup = sh.sales_rollup(sales, 10).collect()
    assert len(rollup) == 10 and rollup[0].revenue >= rollup[-1].revenue
    summary = sh.summary_table(sales, ["product_id"], ["amount"])
    assert summary.agg(F.sum("rows")).collect()[0][0] == 3000


def test_fx_sql_function(spark):
    register_sql_functions(spark)
    assert spark.sql("SELECT fx_to_usd(10.0, 1.1) AS v").collect()[0].v == 11.0


def test_time_helpers_ignore_the_session_zone(spark):
    from ledgerlens.functions.common import as_instant, as_wall_clock, micros_between, trunc_ts

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:15.5' AS a, timestamp_ntz'2025-03-09 04:00:00' AS b")
        row = df.select(
            trunc_ts("hour", "a").alias("h"),
            trunc_ts("second", "a").alias("s"),
            trunc_ts("week", "a").alias("w"),
            micros_between("a", "b").alias("d"),
            as_wall_clock(as_instant("a")).alias("round_trip"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == dt.datetime(2025, 3, 9, 2) and row.s == dt.datetime(2025, 3, 9, 2, 30, 15)
    assert row.w == dt.datetime(2025, 3, 3) and row.d == 5_384_500_000
    assert row.round_trip == dt.datetime(2025, 3, 9, 2, 30, 15, 500000)
