"""Cost forensics on small metering series with known answers and brute-force checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from ledgerlens.functions.common import AnalysisWindow
from ledgerlens.operators import forensics as fx

METERING = (
    "service_type string, entity_id long, name string, database_name string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, credits_used_compute decimal(18,6), credits_used_cloud_services decimal(18,6), "
    "credits_used decimal(18,6), bytes_inserted long, files_inserted long, loaded_at timestamp_ntz"
)


def metering(spark, rows):
    out = []
    for service, entity, name, day, credits in rows:
        ts = dt.datetime.combine(day, dt.time(1))
        c = Decimal(str(credits))
        out.append((service, entity, name, None, ts, ts + dt.timedelta(hours=1), c, Decimal(0), c, None, None, ts))
    return spark.createDataFrame(out, METERING)


def daily_series(start: dt.date, values: list[float]):
    return [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]


def test_period_over_period_floor_and_missing_side(spark):
    w = AnalysisWindow.of("2025-04-01", "2025-04-30")
    rows = [
        ("PIPE", 1, "p", dt.date(2025, 4, 2), 3.0),
        ("PIPE", 1, "p", dt.date(2025, 3, 5), 1.0),
        ("PIPE", 1, "p", dt.date(2025, 3, 5), 1.0),  # a copy of the same hour counts once
        ("TASK", 2, "t", dt.date(2025, 4, 3), 0.5),
        ("NEW", 3, "n", dt.date(2025, 4, 3), 2.0),
    ]
    got = {r.key: r for r in fx.period_over_period(metering(spark, rows), w).collect()}
    assert set(got) == {"PIPE", "NEW"}
    assert (got["PIPE"].current_credits, got["PIPE"].prior_credits, got["PIPE"].pct_change) == (3.0, 1.0, 200.0)
    assert got["NEW"].prior_credits == 0.0 and got["NEW"].pct_change is None


def test_rolling_baseline_matches_pandas(spark):
    rng = np.random.default_rng(7)
    start = dt.date(2025, 1, 1)
    values = [round(float(v), 3) for v in rng.uniform(0, 5, 60)]
    rows = [("SVC", 1, "x", d, v) for d, v in daily_series(start, values) if v > 0.5]
    got = fx.rolling_baseline(metering(spark, rows)).orderBy("usage_date").toPandas()
    s = pd.Series([v if v > 0.5 else 0.0 for v in values])
    prev = s.shift(1).rolling(28, min_periods=14)
    med, sd = prev.median(), prev.std()
    assert np.allclose(got["credits"], s)
    assert np.allclose(got["baseline_median"].astype(float), med, equal_nan=True)
    assert np.allclose(got["baseline_sd"].astype(float), sd, equal_nan=True)


def test_changepoint_fires_on_step_and_not_on_new_series(spark):
    w = AnalysisWindow.of("2025-04-01", "2025-04-30")
    base = daily_series(dt.date(2025, 2, 25), [1.0] * 40 + [3.0] * 25)
    fresh = daily_series(dt.date(2025, 4, 10), [5.0] * 10)
    rows = [("A", 1, "a", d, v) for d, v in base] + [("B", 2, "b", d, v) for d, v in fresh]
    cps = {r.key: r for r in fx.changepoints_by_scope(metering(spark, rows), w).where("scope = 'SERVICE'").collect()}
    assert set(cps) == {"A"}
    assert cps["A"].change_date == dt.date(2025, 4, 6)
    assert cps["A"].baseline == 1.0 and cps["A"].observed == 3.0 and cps["A"].jump_pct == 200.0
    assert cps["A"].z is None


def test_verdict_direction_is_null_without_prior_spend(spark):
    w = AnalysisWindow.of("2025-04-01", "2025-04-30")
    row = fx.period_verdict(metering(spark, [("A", 1, "a", dt.date(2025, 4, 2), 2.0)]), w).collect()[0]
    assert row.direction is None and row.top_service == "A" and row.top_pool is None


def test_budget_thresholds_first_crossing(spark):
    rows = [("WAREHOUSE_METERING", 1, "WH", dt.date(2025, 1, d), 20.0) for d in (1, 2, 3, 4)]
    got = {r.threshold_pct: (r.reached_at.day, float(r.mtd_credits)) for r in fx.budget_thresholds(metering(spark, rows)).collect()}
    assert got == {75: (2, 40.0), 90: (3, 60.0), 100: (3, 60.0), 110: (3, 60.0)}


def test_pool_health_by_hand(spark):
    w = AnalysisWindow.of("2025-04-01", "2025-04-30")
    rows = [
        ("WAREHOUSE_METERING", 1, "WH", dt.date(2025, 4, 2), 2.0),
        ("WAREHOUSE_METERING", 1, "WH", dt.date(2025, 4, 3), 3.0),
        ("WAREHOUSE_METERING", 1, "WH", dt.date(2025, 4, 4), 5.0),
        ("WAREHOUSE_METERING", 2, "IDLE", dt.date(2025, 4, 4), 1.0),
    ]
    m = metering(spark, rows)
    load_schema = (
        "warehouse_id long, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "avg_running double, avg_queued_load double, avg_queued_provisioning double, avg_blocked double"
    )
    hour = dt.time(1)
    samples = [
        (1, "WH", dt.datetime.combine(dt.date(2025, 4, 2), hour), 0.04, 0.5),
        (1, "WH", dt.datetime.combine(dt.date(2025, 4, 2), hour) + dt.timedelta(minutes=5), 0.06, 0.5),
        (1, "WH", dt.datetime.combine(dt.date(2025, 4, 3), hour), 0.049, 0.0),
    ]
    load = spark.createDataFrame(
        [(i, n, t, t + dt.timedelta(minutes=5), r, q, 0.0, None) for i, n, t, r, q in samples], load_schema
    )
    got = {r.warehouse_name: r for r in fx.pool_health(m, load, w).collect()}
    wh = got["WH"]
    # Hour 1 runs at 0.05 (not idle), hour 2 at 0.049 (idle), hour 3 has no sample (idle, running 0).
    assert wh.total_credits == 10.0 and wh.idle_credits == 8.0 and abs(wh.idle_share - 0.8) < 1e-12
    assert abs(wh.avg_running - (0.05 + 0.049 + 0) / 3) < 1e-12 and abs(wh.peak_running - 0.05) < 1e-12
    assert abs(wh.avg_queued - 0.5 / 3) < 1e-12 and abs(wh.queue_ratio - (0.5 / 3) / ((0.05 + 0.049) / 3)) < 1e-9
    idle = got["IDLE"]
    assert idle.idle_share == 1.0 and idle.avg_running == 0.0 and idle.queue_ratio == 0.0


def test_service_findings_on_both_sides_of_each_rule(spark):
    from ledgerlens.sources.tables import SCHEMAS

    def hours(entity, service, name, before, after):
        """A daily hour of credits from March on, other credits from 25 April on."""
        for k in range(61):
            at = dt.datetime(2025, 3, 1) + dt.timedelta(days=k)
            credits = Decimal(str(before if at < dt.datetime(2025, 4, 25) else after))
            yield (service, entity, name, None, at, at + dt.timedelta(hours=1), None, None, credits, None, None, at)

    rows = [
        *hours(1, "AUTO_CLUSTERING", "runaway", 0.06, 3), *hours(2, "AUTO_CLUSTERING", "small_base", 0.04, 3),
        *hours(3, "AUTO_CLUSTERING", "cheap", 0.051, 0.08), *hours(4, "PIPE", "p", 0.3, 2), *hours(5, "SEARCH", "s", 0.2, 2),
        *hours(6, "WAREHOUSE_METERING", "w", 1, 9),
    ]
    # Copies of an hour count once; the cheap table's 1.7 credits pass a floor of 1, not one of 5.
    got = fx.service_findings(spark.createDataFrame(rows + rows, SCHEMAS["metering_history"]), AnalysisWindow.of(), 5.0).collect()
    assert {(r.severity, r.area, r.target) for r in got} == {
        ("High", "Runaway clustering", "runaway"), ("Medium", "Service step change", "PIPE"),
    }
    assert all(r.change_date == dt.date(2025, 4, 25) for r in got)
