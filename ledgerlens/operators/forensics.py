"""Cost forensics: why, where and when spend rose, and ranked findings.

All inputs are raw telemetry DataFrames; every function returns a lazy
DataFrame.  Daily series are aggregated first (partial aggregation on the
map side), so the windows that follow run over at most keys x days rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import (
    GIB,
    AnalysisWindow,
    between_ts,
    micros_between,
    round_half_up,
    size_rate,
    trunc_ts,
    ts_lit,
)
from ledgerlens.operators.dedup import landed_between, metering_once

POOL_SERVICE = "WAREHOUSE_METERING"
BASELINE_DAYS = 28
BASELINE_MIN_DAYS = 14
# Metering columns the spend jobs read (the pool name only where pools are keys).
SERVICE_COLS = ["service_type", "start_time", "credits_used"]
METERING_COLS = [*SERVICE_COLS, "name"]


def _cols(scope: str) -> list[str]:
    return METERING_COLS if scope == "pool" else SERVICE_COLS


# ---------------------------------------------------------------- daily usage
def daily_usage(metering: DataFrame, w: AnalysisWindow, scope: str = "service") -> DataFrame:
    """Credits per day and service (``scope='service'``) or pool (``'pool'``) from ``fetch_start``."""
    m = metering_once(metering, _cols(scope)).where(between_ts(F.col("start_time"), w.fetch_start, w.end_excl))
    key_name = "service_type"
    if scope == "pool":
        m = m.where(F.col("service_type") == POOL_SERVICE).withColumnRenamed("name", "warehouse_name")
        key_name = "warehouse_name"
    return (
        m.groupBy(F.to_date("start_time").alias("usage_date"), F.col(key_name))
        .agg(F.sum("credits_used").alias("credits"))
    )


def _scope_key(scope: str) -> Column:
    if scope == "service":
        return F.col("service_type")
    if scope == "pool":
        return F.when(F.col("service_type") == POOL_SERVICE, F.col("name"))
    raise ValueError(f"unknown scope {scope!r}")


def period_over_period(
    metering: DataFrame, w: AnalysisWindow, scope: str = "service", min_credits: float = 1.0
) -> DataFrame:
    """Current against prior period credits per key, above a noise floor."""
    m = metering_once(metering, _cols(scope)).where(between_ts(F.col("start_time"), w.prior_start, w.end_excl))
    current = F.col("start_time") >= ts_lit(w.start)
    zero = F.lit(0).cast("decimal(28,6)")
    agg = (
        m.select(_scope_key(scope).alias("key"), "start_time", "credits_used")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.coalesce(F.sum(F.when(current, F.col("credits_used"))), zero).alias("cur"),
            F.coalesce(F.sum(F.when(~current, F.col("credits_used"))), zero).alias("pri"),
        )
        .where((F.col("cur") >= min_credits) | (F.col("pri") >= min_credits))
    )
    delta = F.col("cur") - F.col("pri")
    return agg.select(
        "key",
        round_half_up(F.col("cur"), 2).alias("current_credits"),
        round_half_up(F.col("pri"), 2).alias("prior_credits"),
        round_half_up(delta, 2).alias("delta"),
        round_half_up(F.when(F.col("pri") > 0, F.try_divide(delta * 100, F.col("pri"))), 2).alias("pct_change"),
    )


def period_verdict(metering: DataFrame, w: AnalysisWindow) -> DataFrame:
    """One row: totals, direction and the service and pool that drove a rise.

    Per-key deltas for both scopes come from one grouped pass over a tagged
    copy of each row; a final global aggregate picks the leaders.
    """
    m = metering_once(metering, METERING_COLS).where(between_ts(F.col("start_time"), w.prior_start, w.end_excl))
    current = F.col("start_time") >= ts_lit(w.start)
    tagged = m.select(
        "start_time",
        "credits_used",
        F.explode(
            F.array(
                F.struct(F.lit("service").alias("scope"), F.col("service_type").alias("key")),
                F.struct(F.lit("pool").alias("scope"), _scope_key("pool").alias("key")),
            )
        ).alias("t"),
    ).where(F.col("t.key").isNotNull() | (F.col("t.scope") == "service"))
    zero = F.lit(0).cast("decimal(28,6)")
    per_key = tagged.groupBy(F.col("t.scope").alias("scope"), F.col("t.key").alias("key")).agg(
        F.coalesce(F.sum(F.when(current, F.col("credits_used"))), zero).alias("cur"),
        F.coalesce(F.sum(F.when(~current, F.col("credits_used"))), zero).alias("pri"),
    ).withColumn("delta", F.col("cur") - F.col("pri"))

    def leader(scope: str) -> tuple[Column, Column]:
        rising = (F.col("scope") == scope) & (F.col("delta") > 0) & F.col("key").isNotNull()
        order = F.when(rising, F.struct((-F.col("delta")).alias("d"), F.col("key").alias("k")))
        return F.min_by(F.col("key"), order), F.min_by(F.col("delta"), order)

    is_service = F.col("scope") == "service"
    top_service, top_service_delta = leader("service")
    top_pool, top_pool_delta = leader("pool")
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(is_service, F.col("cur"))), zero).alias("tc"),
        F.coalesce(F.sum(F.when(is_service, F.col("pri"))), zero).alias("tp"),
        top_service.alias("top_service"),
        top_service_delta.alias("tsd"),
        top_pool.alias("top_pool"),
        top_pool_delta.alias("tpd"),
    )
    delta = F.col("tc") - F.col("tp")
    return totals.select(
        round_half_up(F.col("tc"), 2).alias("total_current"),
        round_half_up(F.col("tp"), 2).alias("total_prior"),
        round_half_up(delta, 2).alias("delta"),
        round_half_up(F.when(F.col("tp") > 0, F.try_divide(delta * 100, F.col("tp"))), 2).alias("pct_change"),
        F.when(F.col("tp") == 0, F.lit(None).cast("string"))
        .when(delta > 0, "UP")
        .when(delta < 0, "DOWN")
        .otherwise("FLAT")
        .alias("direction"),
        "top_service",
        round_half_up(F.col("tsd"), 2).alias("top_service_delta"),
        "top_pool",
        round_half_up(F.col("tpd"), 2).alias("top_pool_delta"),
    )


def bucket_trend(metering: DataFrame, w: AnalysisWindow, grain: str = "week") -> DataFrame:
    """Credits per service re-bucketed to day, Monday-based week or month inside the window."""
    units = {"day": "DD", "week": "week", "month": "month"}
    if grain not in units:
        raise ValueError(f"unknown grain {grain!r}")
    m = metering_once(metering, SERVICE_COLS).where(between_ts(F.col("start_time"), w.start, w.end_excl))
    day = F.to_date("start_time")
    bucket = day if grain == "day" else F.trunc(day, units[grain])
    return m.groupBy(bucket.alias("bucket_start"), "service_type").agg(F.sum("credits_used").alias("credits"))


# ------------------------------------------------------- rolling baselines
def _baseline_window(keys: list[str], date_col: str = "usage_date") -> Window:
    return Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-BASELINE_DAYS, -1)


def with_baseline(series: DataFrame, keys: list[str], value: str = "credits") -> DataFrame:
    """Add the median, sample stddev and size of the previous 28 days (today excluded).

    ``percentile(v, 0.5)`` interpolates like a median and accepts a sliding
    frame.  Both statistics are NULL with fewer than 14 previous days.
    """
    win = _baseline_window(keys)
    enough = F.count(value).over(win) >= BASELINE_MIN_DAYS
    return series.withColumns(
        {
            "baseline_median": F.when(enough, F.percentile(F.col(value), 0.5).over(win)),
            "baseline_sd": F.when(enough, F.stddev_samp(F.col(value)).over(win)),
        }
    )


def zero_fill(daily: DataFrame, keys: list[str], lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """One row per key and date from ``lo`` to ``hi`` (default: the key's own first
    and last date), with ``credits`` 0 where the key had no row.

    The day-to-credits pairs of a key fit in a map bounded by the range length,
    so the grid comes from ``sequence`` without a join.
    """
    per_key = daily.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("usage_date", "credits"))).alias("by_day"),
        F.min("usage_date").alias("first_day"),
        F.max("usage_date").alias("last_day"),
    )
    lo = F.col("first_day") if lo is None else lo
    hi = F.col("last_day") if hi is None else hi
    return per_key.select(
        *keys,
        F.explode(F.sequence(lo, hi)).alias("usage_date"),
        "by_day",
    ).select(
        *keys,
        "usage_date",
        F.coalesce(F.col("by_day")[F.col("usage_date")], F.lit(0)).cast("double").alias("credits"),
    )


def rolling_baseline(metering: DataFrame) -> DataFrame:
    """Zero-filled daily credits per service over the whole input's date range,
    with the median and sample stddev of the previous 28 days."""
    daily = metering_once(metering, SERVICE_COLS).groupBy(
        "service_type", F.to_date("start_time").alias("usage_date")
    ).agg(F.sum("credits_used").alias("credits"))
    bounds = daily.agg(F.min("usage_date"), F.max("usage_date"))
    lo = bounds.select(F.col("min(usage_date)")).scalar()
    hi = bounds.select(F.col("max(usage_date)")).scalar()
    filled = zero_fill(daily, ["service_type"], lo, hi)
    return with_baseline(filled, ["service_type"]).select(
        "service_type", "usage_date", "credits", "baseline_median", "baseline_sd"
    )


def first_changepoints(
    daily: DataFrame,
    keys: list[str],
    start: dt.date,
    z: float = 2.0,
    pct: float = 0.5,
    min_baseline: float = 0.25,
    common_days: bool = False,
) -> DataFrame:
    """First day from ``start`` where a series steps up against its baseline.

    ``daily`` holds ``keys, usage_date, credits``; each series is zero-filled
    over its own first to last day, or with ``common_days`` over those of all series.  A rise fires when the baseline median is
    at least ``min_baseline`` and either the z-score exceeds ``z`` or the jump
    over the median exceeds ``pct``.  Only rises count.
    """
    lo, hi = (daily.select(f("usage_date")).scalar() if common_days else None for f in (F.min, F.max))
    filled = with_baseline(zero_fill(daily, keys, lo, hi), keys)
    med, sd, v = F.col("baseline_median"), F.col("baseline_sd"), F.col("credits")
    zscore = F.when(sd != 0, (v - med) / sd)
    jump = F.when(med > 0, (v - med) / med)
    fires = (F.col("usage_date") >= F.lit(start)) & (med >= min_baseline) & ((zscore > z) | (jump > pct))
    hits = filled.withColumns({"z": zscore, "jump": jump}).where(fires)
    first = hits.groupBy(*keys).agg(
        F.min_by(F.struct("usage_date", "baseline_median", "credits", "jump", "z"), F.col("usage_date")).alias("h")
    )
    return first.select(
        *keys,
        F.col("h.usage_date").alias("change_date"),
        F.col("h.baseline_median").alias("baseline"),
        F.col("h.credits").alias("observed"),
        F.round(F.col("h.jump") * 100, 1).alias("jump_pct"),
        F.col("h.z").alias("z"),
    )


def changepoints_by_scope(
    metering: DataFrame,
    w: AnalysisWindow,
    z: float = 2.0,
    pct: float = 0.5,
    min_baseline: float = 0.25,
) -> DataFrame:
    """Changepoints of the total, each pool and each service over the fetch range."""
    m = metering_once(metering, METERING_COLS).where(between_ts(F.col("start_time"), w.fetch_start, w.end_excl))
    series = m.select(
        F.to_date("start_time").alias("usage_date"),
        "credits_used",
        F.explode(
            F.array(
                F.struct(F.lit("TOTAL").alias("scope"), F.lit("TOTAL").alias("key")),
                F.struct(F.lit("POOL").alias("scope"), _scope_key("pool").alias("key")),
                F.struct(F.lit("SERVICE").alias("scope"), F.col("service_type").alias("key")),
            )
        ).alias("s"),
    ).where(F.col("s.key").isNotNull())
    daily = series.groupBy(
        F.col("s.scope").alias("scope"), F.col("s.key").alias("key"), "usage_date"
    ).agg(F.sum("credits_used").alias("credits"))
    return first_changepoints(daily, ["scope", "key"], w.start, z, pct, min_baseline)


def service_usage(
    metering: DataFrame, w: AnalysisWindow, top_n: int = 15, min_baseline: float = 0.05
) -> DataFrame:
    """Credits per serverless object: top objects per service and their step-change date."""
    lookback = w.start - dt.timedelta(days=35)
    m = (
        metering_once(metering, METERING_COLS)
        .where((F.col("service_type") != POOL_SERVICE) & F.col("name").isNotNull())
        .where(between_ts(F.col("start_time"), min(lookback, w.start), w.end_excl))
    )
    daily = m.groupBy("service_type", "name", F.to_date("start_time").alias("usage_date")).agg(
        F.sum("credits_used").alias("credits")
    )
    in_window = daily.where(F.col("usage_date") >= F.lit(w.start))
    ranked = in_window.groupBy("service_type", "name").agg(F.sum("credits").alias("wc"))
    rank = F.row_number().over(Window.partitionBy("service_type").orderBy(F.col("wc").desc(), F.col("name")))
    top = ranked.withColumn("r", rank).where(F.col("r") <= top_n).drop("r")
    cps = first_changepoints(
        daily.join(top.select("service_type", "name"), ["service_type", "name"], "left_semi"),
        ["service_type", "name"],
        w.start,
        min_baseline=min_baseline,
    )
    return top.join(cps, ["service_type", "name"], "left").select(
        "service_type",
        "name",
        F.col("wc").cast("double").alias("window_credits"),
        "change_date",
        "baseline",
        "observed",
        "jump_pct",
    )


# ---------------------------------------------------------------- pool health
def pool_health(metering: DataFrame, load: DataFrame, w: AnalysisWindow, idle_running: float = 0.05) -> DataFrame:
    """Per pool: total and idle credits, load means and peak, idle share, queue ratio.

    Load samples are averaged per pool and hour before the join, so the join
    sees one row per metered pool-hour on each side.
    """
    hours = (
        metering_once(metering, METERING_COLS)
        .where((F.col("service_type") == POOL_SERVICE) & between_ts(F.col("start_time"), w.start, w.end_excl))
        .select(F.col("name").alias("warehouse_name"), F.col("start_time").alias("hour"), "credits_used")
    )
    hourly_load = (
        load.where(between_ts(F.col("start_time"), w.start, w.end_excl))
        .groupBy("warehouse_name", trunc_ts("hour", "start_time").alias("hour"))
        .agg(F.avg("avg_running").alias("running"), F.avg("avg_queued_load").alias("queued"))
    )
    joined = hours.join(hourly_load, ["warehouse_name", "hour"], "left").fillna(0.0, ["running", "queued"])
    per_pool = joined.groupBy("warehouse_name").agg(
        F.sum("credits_used").alias("total"),
        F.sum(F.when(F.col("running") < idle_running, F.col("credits_used"))).alias("idle"),
        F.avg("queued").alias("avg_queued"),
        F.avg("running").alias("avg_running"),
        F.max("running").alias("peak_running"),
    )
    return per_pool.select(
        "warehouse_name",
        F.col("total").cast("double").alias("total_credits"),
        F.coalesce(F.col("idle"), F.lit(0)).cast("double").alias("idle_credits"),
        "avg_queued",
        "avg_running",
        "peak_running",
        F.when(F.col("total") != 0, F.coalesce(F.col("idle"), F.lit(0)) / F.col("total")).cast("double").alias("idle_share"),
        F.when(F.col("avg_running") == 0, F.lit(0.0))
        .otherwise(F.col("avg_queued") / F.col("avg_running"))
        .alias("queue_ratio"),
    )


def pool_event_counts(events: DataFrame, w: AnalysisWindow) -> DataFrame:
    """Resize, suspend and resume counts per pool; STARTED rows skipped, NULL state kept."""
    name = F.upper("event_name")
    kept = events.where(between_ts(F.col("timestamp"), w.start, w.end_excl)).where(
        F.col("event_state").isNull() | (F.upper("event_state") != "STARTED")
    )
    return kept.groupBy("warehouse_name").agg(
        F.count_if(name.contains("RESIZE")).alias("resizes"),
        F.count_if(name.contains("SUSPEND")).alias("suspends"),
        F.count_if(name.contains("RESUME")).alias("resumes"),
    )


def pool_event_log(events: DataFrame, pool: str, w: AnalysisWindow, n: int = 500) -> DataFrame:
    """The newest ``n`` lifecycle events of one pool."""
    return (
        events.where((F.col("warehouse_name") == pool) & between_ts(F.col("timestamp"), w.start, w.end_excl))
        .orderBy(
            F.col("timestamp").desc(),
            F.col("event_name").asc(),
            F.col("event_state").asc_nulls_last(),
            F.col("cluster_number").asc_nulls_last(),
        )
        .limit(n)
        .select(
            F.col("timestamp").alias("event_time"),
            "event_name",
            "event_reason",
            "event_state",
            "cluster_number",
        )
    )


def load_trend(load: DataFrame, pool: str, w: AnalysisWindow, grain: str = "day") -> DataFrame:
    """Mean and peak running, mean queued and blocked load per bucket for one pool."""
    if grain not in ("hour", "day", "week"):
        raise ValueError(f"unknown grain {grain!r}")
    rows = load.where((F.col("warehouse_name") == pool) & between_ts(F.col("start_time"), w.start, w.end_excl))
    return rows.groupBy(trunc_ts(grain, "start_time").alias("bucket")).agg(
        F.avg("avg_running").alias("avg_running"),
        F.max("avg_running").alias("peak_running"),
        F.avg("avg_queued_load").alias("avg_queued"),
        F.avg("avg_blocked").alias("avg_blocked"),
    )


def budget_thresholds(metering: DataFrame, quota: float = 50.0, levels: list[tuple[int, str]] | None = None) -> DataFrame:
    """When each pool's month-to-date credits first reach each share of a monthly quota.

    The running sum is a window per pool and month; each hour is tagged with
    the thresholds it has reached, and the earliest hour per threshold wins.
    """
    # Threshold percentages of the monthly quota and the action each triggers.
    levels = levels or [(75, "NOTIFY"), (90, "NOTIFY"), (100, "SUSPEND"), (110, "SUSPEND_IMMEDIATE")]
    hours = metering_once(metering, METERING_COLS).where(F.col("service_type") == POOL_SERVICE).select(
        F.col("name").alias("warehouse_name"),
        F.trunc(F.to_date("start_time"), "month").alias("month"),
        "start_time",
        "credits_used",
    )
    mtd = F.sum("credits_used").over(Window.partitionBy("warehouse_name", "month").orderBy("start_time"))
    level_arr = F.array(*[F.struct(F.lit(p).alias("pct"), F.lit(a).alias("action")) for p, a in levels])
    reached = hours.withColumn("mtd", mtd).select(
        "warehouse_name",
        "month",
        "start_time",
        "mtd",
        F.explode(F.filter(level_arr, lambda t: F.col("mtd") >= t["pct"] * quota / 100.0)).alias("t"),
    )
    return reached.groupBy("warehouse_name", "month", F.col("t.pct").alias("threshold_pct"), F.col("t.action").alias("action")).agg(
        F.min_by(F.struct("start_time", "mtd"), F.col("start_time")).alias("h")
    ).select(
        "warehouse_name",
        "month",
        F.col("threshold_pct").cast("int"),
        "action",
        F.col("h.start_time").alias("reached_at"),
        F.col("h.mtd").alias("mtd_credits"),
    )


# -------------------------------------------------------- query fingerprints
def _est_credits(rate_default: float) -> Column:
    return F.col("execution_time") / 3.6e6 * size_rate(F.col("warehouse_size"), rate_default)


def query_fingerprints(queries: DataFrame, w: AnalysisWindow, n: int = 200, accuracy: int = 10000) -> DataFrame:
    """Per parameterized hash: runs before and after ``mid``, latency, scanning,
    spilling and estimated credits; the ``n`` costliest.

    Every aggregate here is partial (``mode`` and ``percentile_approx`` merge
    small buffers), so a hash holding a large share of the log does not
    concentrate raw rows in one task.
    """
    early = F.col("start_time") < ts_lit(w.mid)
    rows = (
        landed_between(queries, "start_time", w.start, w.end_excl)
        .where(
            F.col("query_parameterized_hash").isNotNull()
            & F.col("warehouse_size").isNotNull()
            & (F.col("execution_time") > 0)
        )
    )
    agg = rows.groupBy(F.col("query_parameterized_hash").alias("qhash")).agg(
        F.substring(F.min("query_text"), 1, 140).alias("sample_text"),
        F.mode("warehouse_name", True).alias("warehouse"),
        F.mode("warehouse_size", True).alias("wh_size"),
        F.count("*").alias("runs"),
        F.count_if(early).alias("runs_early"),
        F.count_if(~early).alias("runs_late"),
        (F.sum("execution_time") / 1000.0).alias("total_exec_s"),
        (F.avg("execution_time") / 1000.0).alias("avg_exec_s"),
        (F.avg(F.when(early, F.col("execution_time"))) / 1000.0).alias("avg_exec_s_early"),
        (F.avg(F.when(~early, F.col("execution_time"))) / 1000.0).alias("avg_exec_s_late"),
        (F.percentile_approx("execution_time", 0.95, accuracy) / 1000.0).alias("p95_exec_s"),
        (F.sum("queued_overload_time") / 1000.0).alias("queued_overload_s"),
        (F.sum("bytes_scanned") / GIB).alias("gb_scanned"),
        (F.sum("bytes_spilled_to_local_storage") / GIB).alias("gb_spill_local"),
        (F.sum("bytes_spilled_to_remote_storage") / GIB).alias("gb_spill_remote"),
        F.sum("partitions_scanned").alias("_ps"),
        F.sum("partitions_total").alias("partitions_total"),
        F.sum(_est_credits(1.0)).alias("est_credits"),
    )
    return (
        agg.withColumn(
            "scan_ratio",
            F.when(F.col("partitions_total") != 0, F.col("_ps") / F.col("partitions_total")),
        )
        .orderBy(F.col("est_credits").desc(), F.col("qhash"))
        .limit(n)
        .select(
            "qhash", "sample_text", "warehouse", "wh_size", "runs", "runs_early", "runs_late",
            "total_exec_s", "avg_exec_s", "avg_exec_s_early", "avg_exec_s_late", "p95_exec_s",
            "queued_overload_s", "gb_scanned", "gb_spill_local", "gb_spill_remote", "scan_ratio",
            "partitions_total", "est_credits",
        )
    )


def with_flags(fps: DataFrame, min_credits: float = 1.0) -> DataFrame:
    """Add regression, new, remote-spill and poor-pruning flags to fingerprints."""
    flags = {
        "is_regression": (F.col("runs_early") >= 5)
        & (F.col("runs_late") >= 5)
        & F.coalesce(F.col("avg_exec_s_late") > 1.5 * F.col("avg_exec_s_early"), F.lit(False)),
        "is_new": (F.col("runs_early") == 0) & (F.col("est_credits") >= max(min_credits, 1.0)),
        "is_remote_spill": F.col("gb_spill_remote") > 1,
        "is_poor_pruning": F.coalesce(F.col("scan_ratio") > 0.8, F.lit(False)) & (F.col("partitions_total") > 10000),
    }
    out = fps.withColumns(flags)
    names = [("is_regression", "regression"), ("is_new", "new"), ("is_remote_spill", "remote_spill"), ("is_poor_pruning", "poor_pruning")]
    return out.withColumn("flags", F.concat_ws(",", *[F.when(F.col(c), F.lit(label)) for c, label in names]))


def fingerprint_flags(fps: DataFrame, min_credits: float = 1.0) -> DataFrame:
    return with_flags(fps, min_credits).select(
        "qhash", "is_regression", "is_new", "is_remote_spill", "is_poor_pruning", "flags"
    )


FINDING_COLUMNS = ["severity", "area", "target", "trigger_metric", "finding", "recommendation"]


def _finding(fires: Column, severity: str | Column, area: str, metric: Column, finding: Column, advice: str) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.when(
        fires,
        F.struct(
            sev.alias("severity"),
            F.lit(area).alias("area"),
            F.col("target").cast("string").alias("target"),
            metric.cast("double").alias("trigger_metric"),
            finding.alias("finding"),
            F.lit(advice).alias("recommendation"),
        ),
    )


def _explode_findings(df: DataFrame, rules: list[Column]) -> DataFrame:
    return df.select(F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("f")).select(
        *[F.col(f"f.{c}").alias(c) for c in FINDING_COLUMNS]
    )


def query_findings(fps: DataFrame, min_credits: float = 1.0, top_n: int = 50) -> DataFrame:
    """Rule-based findings on the ``top_n`` costliest fingerprints."""
    top = with_flags(fps.orderBy(F.col("est_credits").desc(), F.col("qhash")).limit(top_n), min_credits)
    top = top.withColumn("target", F.col("qhash"))
    fmt = F.format_string
    rules = [
        _finding(
            F.col("is_regression"), "High", "Regression",
            100 * (F.col("avg_exec_s_late") / F.col("avg_exec_s_early") - 1),
            fmt("Mean execution rose from %.1f s to %.1f s", F.col("avg_exec_s_early"), F.col("avg_exec_s_late")),
            "Compare the query profile before and after the change; check data growth, plan changes and pool size.",
        ),
        _finding(
            F.col("is_new"), "Medium", "New expensive query", F.col("est_credits"),
            fmt("New in the second half, %.2f estimated credits", F.col("est_credits")),
            "Confirm the new workload is expected and sized on the right pool.",
        ),
        _finding(
            F.col("gb_spill_remote") > 1, "High", "Remote spill", F.col("gb_spill_remote"),
            fmt("%.2f GB spilled to remote storage", F.col("gb_spill_remote")),
            "Reduce the data per operator or run it on a larger pool.",
        ),
        _finding(
            (F.col("gb_spill_local") > 50) & ~(F.col("gb_spill_remote") > 1), "Medium", "Local spill",
            F.col("gb_spill_local"),
            fmt("%.2f GB spilled to local storage", F.col("gb_spill_local")),
            "Check join and aggregation sizes; consider a larger pool.",
        ),
        _finding(
            F.col("is_poor_pruning"), "Medium", "Poor pruning", F.col("scan_ratio"),
            fmt("Scans %.0f%% of %d partitions", F.col("scan_ratio") * 100, F.col("partitions_total")),
            "Filter on the clustering columns or recluster the table.",
        ),
    ]
    return _explode_findings(top, rules)


def pool_findings(health: DataFrame, counts: DataFrame, days: int, min_credits: float = 1.0) -> DataFrame:
    """Rule-based findings on pools: idle burn, queueing, resizes and resume churn."""
    both = health.join(counts, "warehouse_name", "full").withColumn("target", F.col("warehouse_name"))
    total_ok = F.coalesce(F.col("total_credits") >= min_credits, F.lit(False))
    resumes_per_day = F.col("resumes") / float(days)
    fmt = F.format_string
    rules = [
        _finding(
            total_ok & (F.col("idle_share") > 0.30),
            F.when(F.col("idle_credits") > 25, "High").otherwise("Medium"), "Idle", F.col("idle_share"),
            fmt("%.0f%% of credits burned while idle", F.col("idle_share") * 100),
            "Lower the auto-suspend time or consolidate workloads.",
        ),
        _finding(
            total_ok & (F.col("queue_ratio") > 0.20),
            "High", "Queueing", F.col("queue_ratio"),
            fmt("Queued load is %.0f%% of running load", F.col("queue_ratio") * 100),
            "Add clusters or move heavy workloads to another pool.",
        ),
        _finding(
            F.col("resizes") > 10, "Medium", "Resizes", F.col("resizes"),
            fmt("%d resizes in the window", F.col("resizes")),
            "Settle on a size or schedule resizes deliberately.",
        ),
        _finding(
            resumes_per_day > 10, "Low", "Resume churn", resumes_per_day,
            fmt("%.1f resumes per day", resumes_per_day),
            "Raise the auto-suspend time so short gaps do not cycle the pool.",
        ),
    ]
    return _explode_findings(both, rules)


def service_findings(metering: DataFrame, w: AnalysisWindow, min_credits: float = 1.0, top_n: int = 10) -> DataFrame:
    """Tables whose automatic clustering ran away, and services whose daily cost stepped up.

    Of each kind only the ``top_n`` largest jumps are considered; small tables and compute
    pools, which have findings of their own, are dropped after that.
    """
    m = metering_once(metering, [*SERVICE_COLS, "name"]).where(between_ts(F.col("start_time"), w.fetch_start, w.end_excl))

    def steps(rows: DataFrame, target: str, min_baseline: float) -> DataFrame:
        daily = rows.groupBy(F.col(target).alias("target"), F.to_date("start_time").alias("usage_date")).agg(
            F.sum("credits_used").alias("credits")
        )
        found = first_changepoints(daily, ["target"], w.start, min_baseline=min_baseline, common_days=True)
        current = daily.where(F.col("usage_date") >= F.lit(w.start)).groupBy("target").agg(F.sum("credits").alias("current"))
        return found.orderBy(F.col("jump_pct").desc_nulls_last(), "target").limit(top_n).join(current, "target")

    def rows(found: DataFrame, severity: str, area: str, text: str, advice: str) -> DataFrame:
        return found.select(
            F.lit(severity).alias("severity"), F.lit(area).alias("area"), "target", "change_date", "baseline", "observed",
            F.format_string(text, "target", F.col("change_date").cast("string")).alias("finding"),
            F.lit(advice).alias("recommendation"), F.col("jump_pct").alias("trigger_metric"),
        )

    tables = steps(m.where(F.col("service_type") == "AUTO_CLUSTERING"), "name", 0.05)
    services = steps(m, "service_type", 0.25)
    return rows(
        tables.where(F.col("current") >= max(min_credits, 1.0)), "High", "Runaway clustering",
        "Clustering credits of %s stepped up on %s", "Review the table's clustering key and how its rows change.",
    ).union(
        rows(
            services.where(F.col("target") != POOL_SERVICE), "Medium", "Service step change",
            "%s credits stepped up on %s", "Find the objects behind the rise in the serverless usage report.",
        )
    )


def severity_order() -> Column:
    return F.when(F.col("severity") == "High", 0).when(F.col("severity") == "Medium", 1).otherwise(2)


def ranked_findings(*parts: DataFrame) -> DataFrame:
    """Union of findings ordered by severity, then area and target."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(severity_order(), "area", "target")


def cost_by_database(queries: DataFrame, w: AnalysisWindow, n: int = 100) -> DataFrame:
    """Estimated credits per session database, early and late halves, growth."""
    early = F.col("start_time") < ts_lit(w.mid)
    rows = (
        landed_between(queries, "start_time", w.start, w.end_excl)
        .where(F.col("warehouse_size").isNotNull() & (F.col("execution_time") > 0))
        .withColumn("cr", _est_credits(1.0))
    )
    zero = F.lit(0.0)
    agg = rows.groupBy(F.coalesce("database_name", F.lit("(no database context)")).alias("database_name")).agg(
        F.count("*").alias("runs"),
        (F.sum("execution_time") / 1000.0).alias("total_exec_s"),
        F.sum("cr").alias("est_credits"),
        F.coalesce(F.sum(F.when(early, F.col("cr"))), zero).alias("est_credits_early"),
        F.coalesce(F.sum(F.when(~early, F.col("cr"))), zero).alias("est_credits_late"),
    )
    return (
        agg.withColumn(
            "growth_pct",
            F.when(
                F.col("est_credits_early") != 0,
                100 * (F.col("est_credits_late") - F.col("est_credits_early")) / F.col("est_credits_early"),
            ),
        )
        .orderBy(F.col("est_credits").desc(), "database_name")
        .limit(n)
    )


def top_hash(queries: DataFrame) -> Column:
    """The parameterized hash with the most rows (ties: smallest), as a scalar subquery."""
    counts = queries.where(F.col("query_parameterized_hash").isNotNull()).groupBy("query_parameterized_hash").count()
    return counts.orderBy(F.col("count").desc(), "query_parameterized_hash").limit(1).select(
        "query_parameterized_hash"
    ).scalar()


def fingerprint_trend(
    queries: DataFrame, w: AnalysisWindow, qhash: str | None = None, grain: str = "day", accuracy: int = 10000
) -> DataFrame:
    """Runs, mean and p95 execution, scanned and spilled GB per bucket for one hash."""
    rows = landed_between(queries, "start_time", w.start, w.end_excl)
    target = F.lit(qhash) if qhash is not None else top_hash(rows)
    rows = rows.where(F.col("query_parameterized_hash") == target)
    return rows.groupBy(F.to_date(trunc_ts(grain, "start_time")).alias("bucket")).agg(
        F.count("*").alias("runs"),
        (F.avg("execution_time") / 1000.0).alias("avg_exec_s"),
        (F.percentile_approx("execution_time", 0.95, accuracy) / 1000.0).alias("p95_exec_s"),
        (F.sum("bytes_scanned") / GIB).alias("gb_scanned"),
        ((F.sum("bytes_spilled_to_local_storage") + F.sum("bytes_spilled_to_remote_storage")) / GIB).alias("gb_spilled"),
    )


def data_freshness(queries: DataFrame, as_of: dt.datetime, span: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Latest end time among statements started in ``[as_of - span, as_of)`` and its lag."""
    recent = queries.where(between_ts(F.col("start_time"), as_of - span, as_of))
    latest = recent.agg(F.max("end_time").alias("latest_end_time"))
    lag_us = micros_between(F.col("latest_end_time"), ts_lit(as_of))
    return latest.select(
        "latest_end_time",
        F.when(F.col("latest_end_time").isNotNull(), F.floor(lag_us / 60_000_000)).cast("bigint").alias("lag_minutes"),
    )


def top_offenders(
    pop_pool: DataFrame,
    flagged: DataFrame,
    health: DataFrame,
    n_pools: int = 3,
    n: int = 5,
) -> DataFrame:
    """Short ranked lists: pools by cost and growth, regressions, idle and queueing pools, spillers."""

    def ranked(df: DataFrame, name: str, target: Column, metric: Column, k: int) -> DataFrame:
        rows = df.select(target.cast("string").alias("target"), metric.cast("double").alias("metric"))
        top = rows.orderBy(F.col("metric").desc(), "target").limit(k)
        rank = F.row_number().over(Window.partitionBy("list").orderBy(F.col("metric").desc(), "target"))
        return top.withColumn("list", F.lit(name)).withColumn("rank", rank.cast("int")).select("list", "rank", "target", "metric")

    spill = F.col("gb_spill_remote") + F.col("gb_spill_local")
    parts = [
        ranked(pop_pool, "pool_cost", F.col("key"), F.col("current_credits"), n_pools),
        ranked(pop_pool.where(F.col("delta") > 0), "pool_growth", F.col("key"), F.col("delta"), n_pools),
        ranked(flagged.where(F.col("is_regression")), "regression", F.col("qhash"), F.col("est_credits"), n),
        ranked(health.where(F.col("idle_share") > 0.30), "idle", F.col("warehouse_name"), F.col("idle_credits"), n),
        ranked(health.where(F.col("queue_ratio") > 0.20), "queueing", F.col("warehouse_name"), F.col("queue_ratio"), n),
        ranked(flagged.where(spill > 0), "spill", F.col("qhash"), spill, n),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transfer_by_route(transfers: DataFrame, w: AnalysisWindow, grain: str = "day") -> DataFrame:
    """Data transfer per route (type, source and target cloud and region): TB per
    bucket with the route's window total and rank."""
    route = F.concat_ws(
        " ",
        F.col("transfer_type"),
        F.concat_ws("/", "source_cloud", "source_region"),
        F.lit("->"),
        F.concat_ws("/", "target_cloud", "target_region"),
    )
    rows = transfers.where(between_ts(F.col("start_time"), w.start, w.end_excl)).withColumn("route", route)
    per_bucket = rows.groupBy("route", F.to_date(trunc_ts(grain, "start_time")).alias("bucket")).agg(
        (F.sum("bytes_transferred") / 1024.0**4).alias("tb")
    )
    totals = rows.groupBy("route").agg((F.sum("bytes_transferred") / 1024.0**4).alias("window_tb"))
    ranked = totals.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("window_tb").desc())))
    return per_bucket.join(ranked, "route")
