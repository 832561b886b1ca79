"""Cost forensics jobs over a folder of raw telemetry tables.

Each job reads what it needs with declared schemas and returns a lazy
DataFrame; defaults are the April 2025 analysis window against March.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.common import AnalysisWindow, to_ts
from ledgerlens.operators import forensics as fx
from ledgerlens.operators.dedup import landed_queries
from ledgerlens.sources.tables import Tables, query_log

START, END = "2025-04-01", "2025-04-30"
AS_OF = "2025-05-01 00:00:00"


def daily_usage_by_service(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Credits per day and service type over the window's fetch range."""
    return fx.daily_usage(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), "service")


def daily_usage_by_pool(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Credits per day and compute pool over the window's fetch range."""
    return fx.daily_usage(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), "pool")


def spend_period_comparison(
    spark: SparkSession, root: str, scope: str = "service", start=START, end=END, min_credits: float = 1.0
) -> DataFrame:
    """Current against prior period credits per service or pool, above a noise floor."""
    return fx.period_over_period(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), scope, min_credits)


def spend_verdict(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """One-row verdict: did spend rise, and which service and pool drove it."""
    return fx.period_verdict(Tables(spark, root).metering_history, AnalysisWindow.of(start, end))


def spend_trend(spark: SparkSession, root: str, grain: str = "week", start=START, end=END) -> DataFrame:
    """Credits per service per day, Monday-based week or month inside the window."""
    return fx.bucket_trend(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), grain)


def rolling_spend_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled daily credits per service with the previous 28 days' median and stddev."""
    return fx.rolling_baseline(Tables(spark, root).metering_history)


def spend_changepoints(
    spark: SparkSession, root: str, start=START, end=END, z: float = 2.0, pct: float = 0.5, min_baseline: float = 0.25
) -> DataFrame:
    """First step-up day in the window for the total, each pool and each service."""
    return fx.changepoints_by_scope(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), z, pct, min_baseline)


def serverless_usage(spark: SparkSession, root: str, start=START, end=END, top_n: int = 15) -> DataFrame:
    """Top serverless objects per service with their step-change date."""
    return fx.service_usage(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), top_n)


def pool_health(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Per pool: total and idle credits, load, idle share and queue ratio."""
    t = Tables(spark, root)
    return fx.pool_health(t.metering_history, t.warehouse_load, AnalysisWindow.of(start, end))


def pool_event_counts(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Resize, suspend and resume counts per pool."""
    return fx.pool_event_counts(Tables(spark, root).warehouse_events, AnalysisWindow.of(start, end))


def pool_findings(spark: SparkSession, root: str, start=START, end=END, min_credits: float = 1.0) -> DataFrame:
    """Idle, queueing, resize and resume-churn findings per pool."""
    t = Tables(spark, root)
    w = AnalysisWindow.of(start, end)
    health = fx.pool_health(t.metering_history, t.warehouse_load, w)
    counts = fx.pool_event_counts(t.warehouse_events, w)
    return fx.pool_findings(health, counts, w.days, min_credits)


def pool_event_log(spark: SparkSession, root: str, pool: str = "BI_DASHBOARD_WH", start=START, end=END) -> DataFrame:
    """Newest 500 lifecycle events of one pool."""
    return fx.pool_event_log(Tables(spark, root).warehouse_events, pool, AnalysisWindow.of(start, end))


def pool_load_trend(
    spark: SparkSession, root: str, pool: str = "BI_DASHBOARD_WH", grain: str = "day", start=START, end=END
) -> DataFrame:
    """Load per time bucket for one pool."""
    return fx.load_trend(Tables(spark, root).warehouse_load, pool, AnalysisWindow.of(start, end), grain)


def budget_thresholds(spark: SparkSession, root: str, quota: float = 50.0) -> DataFrame:
    """First hour each pool's month-to-date credits reach 75/90/100/110% of a quota."""
    return fx.budget_thresholds(Tables(spark, root).metering_history, quota)


def query_fingerprints(spark: SparkSession, root: str, landed: str | None = None, start=START, end=END, n: int = 200) -> DataFrame:
    """The costliest parameterized query hashes with their run statistics."""
    return fx.query_fingerprints(query_log(spark, root, landed), AnalysisWindow.of(start, end), n)


def fingerprint_flags(spark: SparkSession, root: str, landed: str | None = None, start=START, end=END, min_credits: float = 1.0) -> DataFrame:
    """Regression, new, remote-spill and poor-pruning flags per top fingerprint."""
    fps = fx.query_fingerprints(query_log(spark, root, landed), AnalysisWindow.of(start, end))
    return fx.fingerprint_flags(fps, min_credits)


def query_findings(spark: SparkSession, root: str, landed: str | None = None, start=START, end=END, min_credits: float = 1.0) -> DataFrame:
    """Findings on the 50 costliest fingerprints."""
    fps = fx.query_fingerprints(query_log(spark, root, landed), AnalysisWindow.of(start, end))
    return fx.query_findings(fps, min_credits)


def cost_by_database(spark: SparkSession, root: str, landed: str | None = None, start=START, end=END) -> DataFrame:
    """Estimated credits per database with early/late growth."""
    return fx.cost_by_database(query_log(spark, root, landed), AnalysisWindow.of(start, end))


def fingerprint_trend(
    spark: SparkSession,
    root: str,
    qhash: str | None = None,
    grain: str = "day",
    start=START,
    end=END,
    landed: str | None = None,
) -> DataFrame:
    """Per-bucket runs and latency of one hash (default: the most frequent)."""
    return fx.fingerprint_trend(query_log(spark, root, landed), AnalysisWindow.of(start, end), qhash, grain)


def telemetry_freshness(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Latest end time among statements started in the last three days."""
    return fx.data_freshness(query_log(spark, root, landed), to_ts(as_of))


def top_offenders(spark: SparkSession, root: str, landed: str | None = None, start=START, end=END) -> DataFrame:
    """Short ranked lists of the costliest, fastest-growing and unhealthiest targets."""
    t = Tables(spark, root)
    w = AnalysisWindow.of(start, end)
    pop_pool = fx.period_over_period(t.metering_history, w, "pool")
    flagged = fx.with_flags(fx.query_fingerprints(query_log(spark, root, landed), w))
    health = fx.pool_health(t.metering_history, t.warehouse_load, w)
    return fx.top_offenders(pop_pool, flagged, health)


def cost_forensics_report(
    spark: SparkSession,
    root: str,
    landed: str | None = None,
    start=START,
    end=END,
    min_credits: float = 1.0,
    export_to: str | None = None,
) -> DataFrame:
    """The whole forensics run as ranked findings, exported as CSV.

    Pool, query and service findings of one date range, from pool health, fingerprints and changepoints,
    ordered by severity.  ``export_to`` (default a run folder under the checkpoint folder) gets them as UTF-8 CSV in
    ``findings``, and the spend of each service and pool against the period before in ``period_comparison``.
    The findings are returned as read back from their file.
    """
    from ledgerlens.session import run_dir
    from ledgerlens.sources.sinks import export_csv, read_csv

    t = Tables(spark, root)
    w = AnalysisWindow.of(start, end)
    health = fx.pool_health(t.metering_history, t.warehouse_load, w)
    counts = fx.pool_event_counts(t.warehouse_events, w)
    fps = fx.query_fingerprints(query_log(spark, root, landed), w)
    findings = fx.ranked_findings(
        fx.pool_findings(health, counts, w.days, min_credits),
        fx.query_findings(fps, min_credits),
        fx.service_findings(t.metering_history, w, min_credits).select(fx.FINDING_COLUMNS),
    )
    folder = export_to or run_dir(spark, "forensics_report")
    by_scope = [fx.period_over_period(t.metering_history, w, scope, min_credits).select(F.lit(scope).alias("scope"), "*") for scope in ("service", "pool")]
    export_csv(by_scope[0].union(by_scope[1]).coalesce(1), f"{folder}/period_comparison")
    path = export_csv(findings.coalesce(1), f"{folder}/findings")
    return read_csv(spark, path, findings.schema).orderBy(fx.severity_order(), "area", "target")


def landed_query_log(spark: SparkSession, root: str, landed: str | None = None) -> DataFrame:
    """The query log with each query id once (latest delivery)."""
    return landed_queries(query_log(spark, root, landed))


def transfer_by_route(spark: SparkSession, root: str, start=START, end=END, grain: str = "day") -> DataFrame:
    """Data transferred per route and day, with each route's total and rank."""
    return fx.transfer_by_route(Tables(spark, root).transfers.distinct(), AnalysisWindow.of(start, end), grain)


def service_findings(spark: SparkSession, root: str, start=START, end=END, min_credits: float = 1.0) -> DataFrame:
    """Which tables' clustering ran away, and which services' daily cost stepped up."""
    return fx.service_findings(Tables(spark, root).metering_history, AnalysisWindow.of(start, end), min_credits).drop("trigger_metric")
