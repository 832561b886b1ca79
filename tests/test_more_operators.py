"""Partial updates, bank search and counts, value spread and watermarked revenue windows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens.operators import integrity as ig
from ledgerlens.operators import layout as lay
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import jobs as sj

T = dt.datetime
BANK = (
    "id long, topic_id long, age_group_id long, level string, question_type string, question_text string, tags string, "
    "is_active boolean, is_favourite boolean, created_at timestamp_ntz, updated_at timestamp_ntz"
)


def _bank(spark):
    rows = [
        (1, 1, 1, "simple", "dilemma", "Is honesty always best?", "ethics", True, False, T(2025, 1, 1), T(2025, 1, 1)),
        (2, 1, 2, "hard", "debate_starter", "Should money be shared?", "money,fair", True, True, T(2025, 1, 2), T(2025, 1, 2)),
        (3, 2, 1, "simple", "puzzle", "What if trees talked?", "", False, False, T(2025, 1, 3), T(2025, 1, 3)),
    ]
    return spark.createDataFrame(rows, BANK)


def test_update_rows_changes_only_given_values(spark):
    changes = spark.createDataFrame([(2, False, None)], "id long, is_active boolean, tags string")
    out = {r.id: r for r in ig.update_rows(_bank(spark), changes, ["id"], F.lit(T(2025, 2, 1)).cast("timestamp_ntz")).collect()}
    assert out[2].is_active is False and out[2].tags == "money,fair" and out[2].updated_at == T(2025, 2, 1)
    assert out[1].updated_at == T(2025, 1, 1)


def test_value_spread_by_file(spark, scratch):
    df = spark.createDataFrame([("a", i) for i in range(6)] + [("b", 9)], "k string, v long")
    df.repartition(3, "v").write.parquet(os.path.join(scratch, "t"))
    stored = spark.read.parquet(os.path.join(scratch, "t"))
    got = {r.k: r for r in lay.value_spread(stored, "k").collect()}
    assert got["b"].rows == 1 and got["b"].files == 1 and abs(got["a"].row_share - 6 / 7) < 1e-12


def test_revenue_windows_ignore_rows_later_than_the_watermark(spark, scratch):
    schema = SCHEMAS["shop_orders"]
    src, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def drop(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, name))

    def order(i, ts, amount):
        return (i, 1, ts, "pending", Decimal(amount), ts, ts)

    drop([order(1, T(2025, 1, 1, 10, 5), "10"), order(2, T(2025, 1, 1, 10, 40), "5")], "b1")
    sj.stream_revenue(spark, f"{src}/*", schema, target, lateness="1 hour")
    # The watermark moves only between micro-batches: after this batch it is 13:00.
    drop([order(3, T(2025, 1, 1, 14, 0), "7")], "b2")
    sj.stream_revenue(spark, f"{src}/*", schema, target, lateness="1 hour")
    drop([order(4, T(2025, 1, 1, 10, 50), "100"), order(5, T(2025, 1, 1, 18, 0), "1")], "b3")
    sj.stream_revenue(spark, f"{src}/*", schema, target, lateness="1 hour")
    got = {(r.window_start.hour): (r.orders, r.revenue) for r in spark.read.parquet(f"{target}/hourly_revenue").collect()}
    assert got[10] == (2, Decimal("15.00"))
    assert got[14] == (1, Decimal("7.00"))
    assert 18 not in got
