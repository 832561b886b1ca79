"""Shop pipeline and incremental refresh on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import refresh as rf
from ledgerlens.operators import shop as sh
from ledgerlens.operators.dedup import latest_orders

ORDER_SCHEMA = "order_id long, customer_id long, order_ts timestamp_ntz, status string, amount decimal(12,2), updated_at timestamp_ntz, ingested_at timestamp_ntz"
T = dt.datetime


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_clean_orders_tests_raw_status(spark):
    rows = [
        (10, 1, T(2026, 3, 1, 10), "pending", Decimal("120.00"), T(2026, 3, 1, 10), T(2026, 3, 1, 10)),
        (11, 2, T(2026, 5, 20, 12), "shipped", Decimal("89.99"), T(2026, 5, 20, 12), T(2026, 5, 20, 12)),
        (12, 1, T(2026, 5, 24, 8), " Returned ", Decimal("45.00"), T(2026, 5, 24, 8), T(2026, 5, 24, 8)),
        (13, 3, T(2026, 5, 25, 8), "returned", Decimal("10.00"), T(2026, 5, 25, 8), T(2026, 5, 25, 8)),
        (14, 3, T(2026, 5, 25, 9), None, Decimal("10.00"), T(2026, 5, 25, 9), T(2026, 5, 25, 9)),
    ]
    out = sh.clean_orders(orders(spark, rows)).orderBy("order_id").collect()
    assert [r.order_id for r in out] == [10, 11, 12]
    assert out[2].status == " returned "


def test_customer_ltv_and_median(spark):
    rows = [
        (1, 100, T(2024, 1, 1), "pending", Decimal("120.00"), T(2024, 1, 1), T(2024, 1, 1)),
        (2, 100, T(2024, 1, 2), "shipped", Decimal("310.99"), T(2024, 1, 2), T(2024, 1, 2)),
        (3, 200, T(2024, 1, 3), "shipped", None, T(2024, 1, 3), T(2024, 1, 3)),
    ]
    ltv = {r.customer_id: r for r in sh.customer_ltv(sh.clean_orders(orders(spark, rows))).collect()}
    assert ltv[100].order_count == 2 and ltv[100].lifetime_value == Decimal("430.99")
    assert ltv[200].lifetime_value is None
    med = {r.customer_id: r.median_amount for r in sh.median_by_key(orders(spark, rows), "customer_id", "amount").collect()}
    assert med == {100: 215.495}


def test_running_total_shares_equal_timestamps_across_days(spark):
    rows = [
        (1, 7, T(2024, 1, 1, 9), "pending", Decimal("1.00"), T(2024, 1, 1), T(2024, 1, 1)),
        (2, 7, T(2024, 1, 1, 9), "pending", Decimal("2.00"), T(2024, 1, 1), T(2024, 1, 1)),
        (3, 7, T(2024, 1, 2, 9), "pending", None, T(2024, 1, 1), T(2024, 1, 1)),
        (4, 7, T(2024, 1, 5, 9), "pending", Decimal("4.00"), T(2024, 1, 1), T(2024, 1, 1)),
        (5, 8, T(2024, 1, 5, 9), "pending", None, T(2024, 1, 1), T(2024, 1, 1)),
    ]
    got = {r.order_id: r.running_total for r in sh.running_total(orders(spark, rows)).collect()}
    assert got == {1: Decimal("3.00"), 2: Decimal("3.00"), 3: Decimal("3.00"), 4: Decimal("7.00"), 5: None}


def test_orders_without_refunds_drops_every_row_of_returned_orders(spark):
    rows = [
        (1, 1, T(2024, 1, 1), "pending", Decimal("1"), T(2024, 1, 1), T(2024, 1, 1)),
        (1, 1, T(2024, 1, 1), "returned", Decimal("1"), T(2024, 1, 2), T(2024, 1, 2)),
        (2, 1, T(2024, 1, 1), "pending", Decimal("1"), T(2024, 1, 1), T(2024, 1, 1)),
        (2, 1, T(2024, 1, 1), "pending", Decimal("1"), T(2024, 1, 1), T(2024, 1, 1)),
    ]
    out = sh.orders_without_refunds(orders(spark, rows)).collect()
    assert sorted(r.order_id for r in out) == [2, 2]


def test_incremental_refresh_equals_full_recompute(spark):
    old_rows = [
        (1, 10, T(2024, 1, 1), "pending", Decimal("5.00"), T(2024, 1, 1), T(2024, 1, 1)),
        (2, 10, T(2024, 1, 2), "pending", Decimal("7.00"), T(2024, 1, 2), T(2024, 1, 2)),
        (3, 20, T(2024, 1, 3), "pending", None, T(2024, 1, 3), T(2024, 1, 3)),
    ]
    new_rows = old_rows + [
        (2, 10, T(2024, 1, 2), "returned", Decimal("7.00"), T(2024, 1, 9), T(2024, 1, 9)),
        (3, 20, T(2024, 1, 3), "returned", None, T(2024, 1, 9), T(2024, 1, 9)),
        (4, 30, T(2024, 1, 4), "shipped", Decimal("1.00"), T(2024, 1, 4), T(2024, 1, 4)),
    ]
    old, new = latest_orders(orders(spark, old_rows)), latest_orders(orders(spark, new_rows))
    changes = rf.snapshot_changes(old, new)
    staged = rf.refresh_rowwise(sh.clean_orders(old), changes, sh.clean_orders)
    assert sorted(staged.collect()) == sorted(sh.clean_orders(new).collect())
    ltv = rf.refresh_by_key(sh.customer_ltv(sh.clean_orders(old)), sh.clean_orders(new), changes, ["customer_id"], sh.customer_ltv)
    full = sh.customer_ltv(sh.clean_orders(new))
    assert sorted(ltv.collect()) == sorted(full.collect())
    assert 20 not in {r.customer_id for r in ltv.collect()}


def test_frozen_rows_never_change(spark):
    schema = "order_date date, region string, revenue decimal(22,2)"
    run1 = spark.createDataFrame([(dt.date(2024, 1, 1), "EMEA", Decimal("1")), (dt.date(2024, 3, 1), "EMEA", Decimal("2"))], schema)
    run2 = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "EMEA", Decimal("9")), (dt.date(2024, 1, 2), "APAC", Decimal("9")), (dt.date(2024, 3, 1), "EMEA", Decimal("3"))],
        schema,
    )
    frozen = F.col("order_date") < F.lit(dt.date(2024, 2, 15))
    stored = rf.refresh_frozen(None, run1, frozen)
    out = {(r.order_date, r.region): (r.revenue, r.is_frozen) for r in rf.refresh_frozen(stored, run2, frozen).collect()}
    assert out == {
        (dt.date(2024, 1, 1), "EMEA"): (Decimal("1"), True),
        (dt.date(2024, 3, 1), "EMEA"): (Decimal("3"), False),
    }


def test_entitled_rows_never_repeat_for_repeated_entitlements(spark):
    enriched = spark.createDataFrame(
        [(1, 1, T(2024, 1, 1), "pending", Decimal("5"), "Ann", " emea "), (2, 2, T(2024, 1, 1), "pending", Decimal("6"), "Bo", "APAC")],
        "order_id long, customer_id long, order_ts timestamp_ntz, status string, amount decimal(12,2), name string, region string",
    )
    ents = spark.createDataFrame([("p1", "EMEA"), ("p1", "EMEA"), ("p2", "APAC")], "consumer string, region string")
    out = sh.entitled_rows(enriched, ents).collect()
    assert sorted((r.consumer, r.order_id, r.region) for r in out) == [("p1", 1, "EMEA"), ("p2", 2, "APAC")]
    assert sh.entitled_rows(enriched, ents, "unknown").count() == 0
    assert "name" not in sh.entitled_rows(enriched, ents).columns


def test_changes_and_refresh_keep_repeated_and_null_rows(spark):
    from collections import Counter

    from ledgerlens.operators import refresh as rf

    kind = "k long, v string"
    old_rows = [(1, "a")] * 3 + [(2, None)] * 2 + [(None, None), (3, "c"), (4, "d")]
    new_rows = [(1, "a")] + [(2, None)] * 4 + [(3, "c"), (5, None), (None, "x")]
    old, new = spark.createDataFrame(old_rows, kind), spark.createDataFrame(new_rows, kind)
    changes = rf.snapshot_changes(old, new)
    got = Counter(map(tuple, changes.collect()))
    added, gone = Counter(new_rows) - Counter(old_rows), Counter(old_rows) - Counter(new_rows)
    assert got == Counter({(*r, "insert"): n for r, n in added.items()} | {(*r, "delete"): n for r, n in gone.items()})

    upper = lambda df: df.selectExpr("upper(v) AS v")  # rows that differ become equal
    assert Counter(rf.refresh_rowwise(upper(old), changes, upper).collect()) == Counter(upper(new).collect())
