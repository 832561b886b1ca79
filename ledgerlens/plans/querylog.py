"""Query-log report jobs ending at ``as_of`` (default 2025-05-01 00:00)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions.common import to_ts
from ledgerlens.operators import querylog as ql
from ledgerlens.session import run_dir
from ledgerlens.sources.sinks import read_written, write_table
from ledgerlens.sources.tables import SCHEMAS, Tables, query_log
from ledgerlens.streaming.jobs import store_once

AS_OF = "2025-05-01 00:00:00"


def slow_queries(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Successful SELECTs over 10 s in the last day; top 50."""
    return ql.slow_queries(query_log(spark, root, landed), to_ts(as_of))


def poor_pruning(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Statements over 5 s scanning >80% of >100 partitions in 7 days; top 30."""
    return ql.poor_pruning(query_log(spark, root, landed), to_ts(as_of))


def repeated_queries(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Identical successful SELECT texts over 2 s run more than three times in a day; top 20."""
    return ql.repeated_queries(query_log(spark, root, landed), to_ts(as_of))


def queue_summary(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Per pool: queued statements in the last day."""
    return ql.queue_summary(query_log(spark, root, landed), to_ts(as_of))


def queued_queries(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF, min_queued_ms: int = 5000) -> DataFrame:
    """Statements queued over 5 s in the last day; top 20."""
    return ql.queued_queries(query_log(spark, root, landed), to_ts(as_of), min_queued_ms)


def spilling_queries(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Statements that spilled in 7 days, worst remote spill first; top 30."""
    return ql.spilling_queries(query_log(spark, root, landed), to_ts(as_of))


def costliest_queries(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Successful statements in 7 days by estimated credits; top 30."""
    return ql.costliest_queries(query_log(spark, root, landed), to_ts(as_of))


def user_summary(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """Per user successful SELECTs in 7 days; top 20 by mean time."""
    return ql.user_summary(query_log(spark, root, landed), to_ts(as_of))


def query_diagnosis(spark: SparkSession, root: str, landed: str | None = None, ids: DataFrame | None = None, day: dt.date = dt.date(2025, 4, 30)) -> DataFrame:
    """Profile and first matching cause of chosen statements (default: those started on 2025-04-30)."""
    return ql.query_diagnosis(query_log(spark, root, landed), ids, None if ids is not None else day)


def daily_latency(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF, pattern: str | None = None) -> DataFrame:
    """Mean latencies per end date and pool over 7 days."""
    return ql.daily_latency(query_log(spark, root, landed), to_ts(as_of), pattern)


def csv_extract(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Export the costliest-queries report as UTF-8 CSV with a header; returns the rows read back."""
    from ledgerlens.sources.sinks import export_csv, read_csv

    report = ql.costliest_queries(query_log(spark, root, landed), to_ts(as_of))
    path = export_csv(report, target or f"{run_dir(spark, 'csv_extract')}/costliest_queries")
    return read_csv(spark, path, report.schema)


# What the common listing shows of each report: the columns that name a row, and its measure.
REPORTS = {
    slow_queries: (["query_id"], "elapsed_s"),
    poor_pruning: (["query_id"], "pct_scanned"),
    repeated_queries: (["query_text"], "total_elapsed_s"),
    queue_summary: (["warehouse_name"], "avg_queued_s"),
    queued_queries: (["query_id"], "queued_s"),
    spilling_queries: (["query_id"], "gb_spilled_remote"),
    costliest_queries: (["query_id"], "estimated_credits"),
    user_summary: (["user_name"], "avg_elapsed_s"),
    query_diagnosis: (["query_id"], "elapsed_s"),
    daily_latency: (["end_date", "warehouse_name"], "avg_elapsed_ms"),
}


def landed_query_reports(spark: SparkSession, root: str, target: str | None = None, source: str | None = None) -> DataFrame:
    """All query-log reports from one landed log, de-duplicated once.

    New files are landed at ``target``.  Each report is stored as a table of its own; returned is a listing of
    all their rows by key and measure.
    """
    from ledgerlens.plans.streams import telemetry_landing

    target = target or run_dir(spark, "landed_reports")
    telemetry_landing(spark, root, target, source)
    once = store_once(spark, target, SCHEMAS["query_history"])
    stored = run_dir(spark, "query_reports")
    listing = []
    for report, (key, measure) in REPORTS.items():
        name = report.__name__
        rows = read_written(spark, write_table(report(spark, root, landed=once), f"{stored}/{name}"))
        text = F.concat_ws(" ", *key) if len(key) > 1 else F.col(key[0]).cast("string")
        listing.append(rows.select(F.lit(name).alias("report"), text.alias("row_key"), F.col(measure).cast("double").alias("measure")))
    return reduce(DataFrame.unionByName, listing)


def query_insight_reports(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """What the engine noted in the last 7 days, per topic and type."""
    return ql.insight_landscape(Tables(spark, root).insights, to_ts(as_of))


def insight_hits(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Statements of the last 7 days in which the engine skipped partitions by itself."""
    return ql.insight_hits(Tables(spark, root).insights, to_ts(as_of))


def insight_adoption(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Whether automatic pruning spreads: statements helped per day over 30 days."""
    return ql.insight_adoption(Tables(spark, root).insights, to_ts(as_of))


def insight_shapes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Recurring query shapes that automatic pruning helps most."""
    return ql.insight_shapes(Tables(spark, root).insights, to_ts(as_of))


def insight_pruning(spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF) -> DataFrame:
    """How many partitions were skipped in statements that automatic pruning helped."""
    return ql.insight_pruning(Tables(spark, root).insights, query_log(spark, root, landed), to_ts(as_of))


def shape_history(
    spark: SparkSession, root: str, landed: str | None = None, as_of=AS_OF, query_hash: str | None = None
) -> DataFrame:
    """Whether one recurring query shape improves: time and pruning of each run."""
    return ql.shape_history(Tables(spark, root).insights, query_log(spark, root, landed), to_ts(as_of), query_hash)
