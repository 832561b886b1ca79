"""Both sides of each finding threshold, and refresh-log reports on built logs."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import forensics as fx
from ledgerlens.operators import refresh as rf

T = dt.datetime
HEALTH = "warehouse_name string, total_credits double, idle_credits double, avg_queued double, avg_running double, peak_running double, idle_share double, queue_ratio double"
COUNTS = "warehouse_name string, resizes long, suspends long, resumes long"


def test_pool_rules_fire_only_past_their_thresholds(spark):
    health = spark.createDataFrame(
        [
            ("IDLE_HIGH", 100.0, 31.0, 0.0, 1.0, 1.0, 0.31, 0.0),
            ("IDLE_MED", 10.0, 3.1, 0.0, 1.0, 1.0, 0.31, 0.0),
            ("IDLE_EDGE", 10.0, 3.0, 0.0, 1.0, 1.0, 0.30, 0.0),
            ("BELOW_FLOOR", 0.5, 0.5, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("QUEUE", 10.0, 0.0, 0.21, 1.0, 1.0, 0.0, 0.21),
            ("QUEUE_EDGE", 10.0, 0.0, 0.2, 1.0, 1.0, 0.0, 0.20),
        ],
        HEALTH,
    )
    counts = spark.createDataFrame([("CHURN", 11, 0, 301), ("CALM", 10, 0, 300)], COUNTS)
    got = {(r.area, r.target): r.severity for r in fx.pool_findings(health, counts, days=30).collect()}
    assert got == {
        ("Idle", "IDLE_HIGH"): "High",
        ("Idle", "IDLE_MED"): "Medium",
        ("Queueing", "QUEUE"): "High",
        ("Resizes", "CHURN"): "Medium",
        ("Resume churn", "CHURN"): "Low",
    }


FPS = (
    "qhash string, sample_text string, warehouse string, wh_size string, runs long, runs_early long, runs_late long, "
    "total_exec_s double, avg_exec_s double, avg_exec_s_early double, avg_exec_s_late double, p95_exec_s double, "
    "queued_overload_s double, gb_scanned double, gb_spill_local double, gb_spill_remote double, scan_ratio double, "
    "partitions_total long, est_credits double"
)


def _fp(h, early, late, e_s, l_s, spill_l=0.0, spill_r=0.0, ratio=None, parts=0, credits=1.0):
    return (h, "", "WH", "X-Small", early + late, early, late, 0.0, 0.0, e_s, l_s, 0.0, 0.0, 0.0, spill_l, spill_r, ratio, parts, credits)


def test_query_rules_fire_only_past_their_thresholds(spark):
    fps = spark.createDataFrame(
        [
            _fp("reg", 5, 5, 1.0, 1.51),
            _fp("reg_edge", 5, 5, 1.0, 1.5),
            _fp("few_runs", 4, 5, 1.0, 9.0),
            _fp("new", 0, 3, None, 2.0, credits=1.0),
            _fp("new_cheap", 0, 3, None, 2.0, credits=0.99),
            _fp("remote", 1, 1, 1.0, 1.0, spill_l=99.0, spill_r=1.01),
            _fp("local", 1, 1, 1.0, 1.0, spill_l=50.01),
            _fp("local_edge", 1, 1, 1.0, 1.0, spill_l=50.0),
            _fp("prune", 1, 1, 1.0, 1.0, ratio=0.81, parts=10001),
            _fp("prune_edge", 1, 1, 1.0, 1.0, ratio=0.81, parts=10000),
        ],
        FPS,
    )
    got = {(r.area, r.target) for r in fx.query_findings(fps).collect()}
    assert got == {
        ("Regression", "reg"),
        ("New expensive query", "new"),
        ("Remote spill", "remote"),
        ("Local spill", "local"),
        ("Poor pruning", "prune"),
    }
    flags = {r.qhash: r.flags for r in fx.fingerprint_flags(fps).collect()}
    assert flags["reg"] == "regression" and flags["reg_edge"] == "" and flags["remote"] == "remote_spill"


LOG = (
    "name string, state string, state_code string, state_message string, refresh_action string, refresh_trigger string, "
    "refresh_start_time timestamp_ntz, refresh_end_time timestamp_ntz, data_timestamp timestamp_ntz, target_lag_sec long, "
    "refresh_mode string, refresh_mode_reason string"
)


def _r(name, state, start, end, lag=60, mode="INCREMENTAL", reason=None):
    return (name, state, None, None, "INCREMENTAL", "SCHEDULED", start, end, start, lag, mode, reason)


def test_refresh_log_reports(spark):
    log = spark.createDataFrame(
        [
            _r("A", "SUCCEEDED", T(2025, 4, 30, 0, 0, 0, 900000), T(2025, 4, 30, 0, 0, 2, 100000)),
            _r("A", "SUCCEEDED", T(2025, 4, 30, 0, 1, 2, 100000), T(2025, 4, 30, 0, 1, 5)),
            _r("A", "SUCCEEDED", T(2025, 4, 30, 0, 3, 0), T(2025, 4, 30, 0, 3, 5)),
            _r("B", "FAILED", T(2025, 4, 30, 23, 55), T(2025, 4, 30, 23, 56)),
            _r("B", "FAILED", T(2025, 4, 20, 1), None),
            _r("C", "SUCCEEDED", T(2025, 4, 1), T(2025, 4, 1, 0, 0, 1), mode="FULL", reason=None),
        ],
        LOG,
    )
    as_of = T(2025, 5, 1)
    dur = {r.name: (r.refreshes, r.avg_seconds, r.max_seconds) for r in rf.refresh_durations(log, as_of).collect()}
    assert dur["A"] == (3, (2 + 3 + 5) / 3, 5)
    failed = rf.failed_refreshes(log, as_of).collect()
    assert sorted(r.refresh_start_time for r in failed) == [T(2025, 4, 30, 23, 55)] and failed[0].alert_due is True
    att = {r.name: r for r in rf.freshness_attainment(log).collect()}
    # Gaps of 62.9 s and 120 s against a 60 s goal.
    assert abs(att["A"].attainment - 120 / 182.9) < 1e-9 and att["A"].breach and att["A"].max_gap_s == 120.0
    assert "C" not in att
    audit = {(r.name, r.refresh_mode_reason): r.refreshes for r in rf.full_refresh_audit(log).collect()}
    assert audit == {("C", None): 1}
