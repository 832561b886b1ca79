"""Streaming jobs: results equal batch, restarts and replays add nothing."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import latest_orders
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import jobs as sj

T = dt.datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def _drop(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_upsert_keeps_latest_across_batches_and_ignores_late_older_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    first = [(1, 1, T(2024, 1, 1), "pending", Decimal("5"), T(2024, 1, 2), T(2024, 1, 2)),
             (2, 1, T(2024, 1, 1), "pending", Decimal("6"), T(2024, 1, 1), T(2024, 1, 1))]
    _drop(_orders(spark, first), src, "b1")
    order = [F.col("updated_at").desc(), F.col("ingested_at").desc()]
    target = os.path.join(scratch, "out")
    sj.stream_upsert(spark, f"{src}/*", SCHEMAS["shop_orders"], ["order_id"], order, target)
    late = [(1, 1, T(2024, 1, 1), "cancelled", Decimal("5"), T(2024, 1, 1), T(2024, 1, 5)),
            (2, 1, T(2024, 1, 1), "shipped", Decimal("6"), T(2024, 1, 3), T(2024, 1, 3))]
    _drop(_orders(spark, late), src, "b2")
    sj.stream_upsert(spark, f"{src}/*", SCHEMAS["shop_orders"], ["order_id"], order, target)
    sj.stream_upsert(spark, f"{src}/*", SCHEMAS["shop_orders"], ["order_id"], order, target)  # restart: nothing new
    stored = sj.read_upserted(spark, target, SCHEMAS["shop_orders"], ["order_id"], order)
    got = {r.order_id: r.status for r in stored.collect()}
    assert got == {1: "pending", 2: "shipped"}
    batch = latest_orders(_orders(spark, first + late))
    assert sorted(stored.collect()) == sorted(batch.collect())


def test_metering_rollup_counts_redelivered_hours_once(spark, scratch):
    schema = SCHEMAS["metering_history"]
    ts = T(2025, 1, 1, 3)
    row = ("PIPE", 7, "p", None, ts, ts + dt.timedelta(hours=1), Decimal("1"), None, Decimal("1.5"), None, None, ts)
    src, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _drop(spark.createDataFrame([row], schema), src, "b1")
    sj.stream_metering_rollup(spark, f"{src}/*", schema, target)
    _drop(spark.createDataFrame([row, row[:4] + (ts + dt.timedelta(hours=1),) + row[5:]], schema), src, "b2")
    sj.stream_metering_rollup(spark, f"{src}/*", schema, target)
    got = sj.latest_version(spark, f"{target}/daily").collect()
    assert [(r.service_type, float(r.credits), r.hours) for r in got] == [("PIPE", 3.0, 2)]


def test_landing_collapses_redeliveries_and_survives_restart(spark, scratch, small):
    schema = SCHEMAS["query_history"]
    raw = spark.read.schema(schema).parquet(f"{small}/query_history.parquet")
    src, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _drop(raw, src, "part1")
    sj.stream_landing(spark, f"{src}/*", schema, target)
    # A later file delivers every row again with a newer loaded_at.
    _drop(raw.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY")), src, "part2")
    sj.stream_landing(spark, f"{src}/*", schema, target)
    sj.stream_landing(spark, f"{src}/*", schema, target)
    landed = sj.landed_table(spark, target, schema)
    assert landed.count() == raw.select("query_id").distinct().count()
    assert landed.where(F.col("source_file").contains("part1")).count() == 0
    source_cols = schema.fieldNames()
    shifted = raw.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    assert landed.select(*source_cols).exceptAll(shifted.select(*source_cols)).count() == 0


def test_orders_stream_equals_batch(spark, scratch, small):
    from ledgerlens.operators.dedup import latest_customers
    from ledgerlens.plans.streams import shop_orders_stream
    from ledgerlens.sources.tables import Tables

    shop_orders_stream(spark, small, target=os.path.join(scratch, "layers"))
    again = shop_orders_stream(spark, small, target=os.path.join(scratch, "layers"))
    t = Tables(spark, small)
    staged = t.shop_orders.where("status <> 'returned'").withColumn("status", F.lower("status"))
    batch = staged.join(latest_customers(t.shop_customers).select("customer_id", "name", "region"), "customer_id").select(again.columns)
    assert sorted(again.collect(), key=str) == sorted(batch.collect(), key=str)


def test_reports_over_the_landed_table_match_the_raw_log(spark, scratch, data_dir, medium):
    from ledgerlens.plans import forensics, querylog
    from ledgerlens.plans.streams import telemetry_landing

    # The odd tables hold deliveries of one id with different start times.
    for folder in (medium, f"{data_dir}/odd"):
        target = os.path.join(scratch, os.path.basename(folder))
        telemetry_landing(spark, folder, target=target)
        for job in (querylog.slow_queries, querylog.user_summary, forensics.cost_by_database):
            landed = job(spark, folder, landed=target)
            plan = landed._jdf.queryExecution().executedPlan().toString()
            assert sorted(landed.collect(), key=str) == sorted(job(spark, folder).collect(), key=str)
            filters = re.findall(r"PartitionFilters: \[([^\]]*)", plan)
            assert filters and all("loaded_date" in f for f in filters)


def test_landing_keeps_statements_loaded_before_their_end(spark, scratch, small):
    from ledgerlens.operators.dedup import landed_between

    schema, hour = SCHEMAS["query_history"], dt.timedelta(hours=1)
    raw = spark.read.schema(schema).parquet(f"{small}/query_history.parquet").limit(1)
    ended = T(2025, 3, 10, 12)

    def delivery(name, end, loaded):
        values = {"query_id": F.lit(name), "start_time": F.lit(end - hour), "end_time": F.lit(end), "loaded_at": F.lit(loaded)}
        return raw.withColumns({k: v if k == "query_id" else v.cast("timestamp_ntz") for k, v in values.items()})

    # "moved" was first said to end in March, and a later delivery, loaded before that, says January.
    rows = [delivery("early", ended, ended - hour), delivery("plain", ended, ended + hour), delivery("moved", ended, T(2025, 1, 5)), delivery("moved", T(2025, 1, 5), T(2025, 1, 6))]
    _drop(rows[0].union(rows[1]).union(rows[2]).union(rows[3]), os.path.join(scratch, "in"), "b1")
    target = os.path.join(scratch, "out")
    for _ in range(2):
        sj.stream_landing(spark, f"{scratch}/in/*", schema, target)
    assert sj.landed_deliveries(spark, target, schema).count() == 4
    for folder in (target, sj.store_once(spark, target, schema)):
        found = landed_between(sj.landed_deliveries(spark, folder, schema), "end_time", T(2025, 3, 1), T(2025, 4, 1))
        assert sorted(r.query_id for r in found.collect()) == ["early", "plain"]


def test_revenue_counts_an_order_at_its_first_state_in_any_arrival_order(spark, scratch):
    at = T(2024, 1, 1, 10, 5)
    state = lambda order, amount, ts, updated: (order, 1, ts, "pending", Decimal(amount), updated, updated)
    rows = [state(1, "9", at, T(2024, 1, 3)), state(1, "5", at, T(2024, 1, 2)), state(2, "7", at, T(2024, 1, 2)),
            state(3, "1", T(2024, 1, 1, 20), T(2024, 1, 2))]
    for k, given in enumerate((rows, rows[::-1])):
        _drop(_orders(spark, given), os.path.join(scratch, f"in{k}"), "b1")
        target = os.path.join(scratch, f"out{k}")
        sj.stream_revenue(spark, f"{scratch}/in{k}/*", SCHEMAS["shop_orders"], target)
        got = [tuple(r) for r in spark.read.parquet(f"{target}/hourly_revenue").collect()]
        assert got == [(T(2024, 1, 1, 10), T(2024, 1, 1, 11), 2, Decimal("12.00"))]


def test_orders_stream_runs_continuously_at_a_freshness_goal(spark, scratch, small):
    from ledgerlens.operators.dedup import latest_customers
    from ledgerlens.sources.tables import read_table

    customers = latest_customers(read_table(spark, small, "shop_customers"))
    target = os.path.join(scratch, "live")
    queries = sj.stream_orders(
        spark, f"{small}/shop_orders*.parquet", SCHEMAS["shop_orders"], customers, target,
        sj.Trigger(available_now=False, interval="1 second"), wait=False,
    )
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    staged = spark.read.parquet(f"{target}/staging_orders").count()
    raw = read_table(spark, small, "shop_orders")
    assert staged == raw.where(F.col("status").isNotNull() & (F.col("status") != "returned")).count()


def test_upsert_batches_write_only_their_own_rows(spark, scratch):
    src, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    table = (SCHEMAS["shop_orders"], ["order_id"], [F.col("updated_at").desc(), F.col("ingested_at").desc()])
    state = lambda key, status, n: (key, 1, T(2024, 1, 1), status, Decimal("1"), T(2024, 1, n), T(2024, 1, n))
    read = lambda: {r.order_id: r.status for r in sj.read_upserted(spark, target, *table).collect()}
    assert read() == {}
    batches = [[state(i, "pending", 1) for i in range(40)], [state(7, "shipped", 3), state(7, "packed", 2)], [state(7, "late", 2), state(41, "pending", 2)]]
    for k, rows in enumerate(batches):
        _drop(_orders(spark, rows), src, f"b{k}")
        sj.stream_upsert(spark, f"{src}/*", *table, target)
    changes = sj._complete(spark, f"{target}/changes")
    assert [spark.read.parquet(path).count() for path in changes.values()] == [40, 1, 2]
    want = {i: "pending" for i in range(42) if i != 40} | {7: "shipped"}
    assert read() == want
    sj.fold_upserts(spark, target, *table)
    sj.fold_upserts(spark, target, *table)  # nothing new to fold
    assert len(sj._complete(spark, f"{target}/base")) == 1 and read() == want
    # A replay of the second batch, and new rows after the fold.
    sj.write_version(_orders(spark, batches[1][:1]), f"{target}/changes", 1)
    _drop(_orders(spark, [state(8, "returned", 9)]), src, "b9")
    sj.stream_upsert(spark, f"{src}/*", *table, target)
    assert read() == want | {8: "returned"}


def test_landed_reports_equal_those_on_the_raw_log(spark, scratch, medium):
    from ledgerlens.plans import querylog

    target = os.path.join(scratch, "landed")
    rows = [tuple(r) for r in querylog.landed_query_reports(spark, medium, target).collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    for report, (key, measure) in querylog.REPORTS.items():
        own = [(" ".join(str(r[k]) for k in key) if r[key[-1]] is not None else None, r[measure]) for r in report(spark, medium).collect()]
        found = {k: v for name, k, v in rows if name == report.__name__}
        assert len(own) == len(found) and all(found[k] == pytest.approx(float(v)) for k, v in own), report.__name__
    again = querylog.landed_query_reports(spark, medium, target).collect()
    assert sorted(map(tuple, again), key=str) == sorted(rows, key=str)
