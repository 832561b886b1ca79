"""Query-log reports: slow, repeated, queued, spilling, costly and poorly pruned statements.

Each report takes the raw query log, keeps each ``query_id`` once (latest
delivery) and reads only the columns it lists, so the scan is pruned to them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.common import GIB, between_ts, preview, round_half_up, size_rate, strip_ascii_space
from ledgerlens.operators.dedup import landed_between, landed_queries


def _recent(queries: DataFrame, as_of: dt.datetime, span: dt.timedelta, col: str = "start_time") -> DataFrame:
    return landed_between(queries, col, as_of - span, as_of)


DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)


def _ok_selects(q: DataFrame) -> DataFrame:
    return q.where((F.col("execution_status") == "SUCCESS") & (F.col("query_type") == "SELECT"))


def slow_queries(queries: DataFrame, as_of: dt.datetime, min_ms: int = 10_000, span: dt.timedelta = DAY, n: int = 50) -> DataFrame:
    """Successful SELECTs slower than ``min_ms`` in ``span``; top ``n`` by elapsed time."""
    q = _ok_selects(_recent(queries, as_of, span)).where(F.col("total_elapsed_time") > min_ms)
    return (
        q.orderBy(F.col("total_elapsed_time").desc(), "query_id")
        .limit(n)
        .select(
            "query_id",
            preview(F.col("query_text")).alias("query_preview"),
            "user_name",
            "warehouse_name",
            "warehouse_size",
            (F.col("total_elapsed_time") / 1000.0).alias("elapsed_s"),
            (F.col("execution_time") / 1000.0).alias("execution_s"),
            ((F.col("queued_overload_time") + F.col("queued_provisioning_time")) / 1000.0).alias("queued_s"),
            (F.col("bytes_scanned") / GIB).alias("gb_scanned"),
            "start_time",
        )
    )


def poor_pruning(
    queries: DataFrame, as_of: dt.datetime, min_partitions: int = 100, min_share: float = 0.8, min_ms: int = 5000, n: int = 30
) -> DataFrame:
    """Statements that scanned most of many partitions; top ``n`` by share scanned."""
    q = _recent(queries, as_of, WEEK).where(
        (F.col("partitions_total") > min_partitions)
        & (F.try_divide(F.col("partitions_scanned"), F.col("partitions_total")) > min_share)
        & (F.col("execution_time") > min_ms)
    )
    pct = F.col("partitions_scanned").cast("decimal(38,6)") * 100 / F.col("partitions_total")
    return (
        q.withColumn("pct_scanned", round_half_up(pct, 2))
        .orderBy(F.col("pct_scanned").desc(), F.col("execution_time").desc(), "query_id")
        .limit(n)
        .select(
            "query_id",
            preview(F.col("query_text")).alias("query_preview"),
            "warehouse_name",
            "partitions_scanned",
            "partitions_total",
            "pct_scanned",
            (F.col("execution_time") / 1000.0).alias("execution_s"),
            "start_time",
        )
    )


def repeated_queries(queries: DataFrame, as_of: dt.datetime, min_ms: int = 2000, min_runs: int = 3, n: int = 20) -> DataFrame:
    """Identical successful SELECT texts run more than ``min_runs`` times in a day."""
    q = _ok_selects(_recent(queries, as_of, DAY)).where(F.col("total_elapsed_time") > min_ms)
    return (
        q.groupBy(strip_ascii_space(F.col("query_text")).alias("query_text"))
        .agg(
            F.count("*").alias("runs"),
            (F.sum("total_elapsed_time") / 1000.0).alias("total_elapsed_s"),
            (F.avg("total_elapsed_time") / 1000.0).alias("avg_elapsed_s"),
        )
        .where(F.col("runs") > min_runs)
        .orderBy(F.col("total_elapsed_s").desc(), "query_text")
        .limit(n)
    )


def queue_summary(queries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per pool, queued statements in the last day: count, mean and max wait, mean queued share."""
    q = _recent(queries, as_of, DAY).where(F.col("queued_overload_time") > 0)
    share = F.when(F.col("total_elapsed_time") != 0, F.col("queued_overload_time") / F.col("total_elapsed_time"))
    return q.groupBy("warehouse_name").agg(
        F.count("*").alias("queued_queries"),
        (F.avg("queued_overload_time") / 1000.0).alias("avg_queued_s"),
        (F.max("queued_overload_time") / 1000.0).alias("max_queued_s"),
        F.avg(share).alias("avg_queued_share"),
    )


def queued_queries(queries: DataFrame, as_of: dt.datetime, min_queued_ms: int = 5000, n: int = 20) -> DataFrame:
    """Statements queued longer than ``min_queued_ms`` in the last day; top ``n``."""
    q = _recent(queries, as_of, DAY).where(F.col("queued_overload_time") > min_queued_ms)
    pct = F.when(
        F.col("total_elapsed_time") != 0,
        F.col("queued_overload_time").cast("decimal(38,6)") * 100 / F.col("total_elapsed_time"),
    )
    return (
        q.orderBy(F.col("queued_overload_time").desc(), "query_id")
        .limit(n)
        .select(
            "query_id",
            "warehouse_name",
            (F.col("queued_overload_time") / 1000.0).alias("queued_s"),
            (F.col("total_elapsed_time") / 1000.0).alias("elapsed_s"),
            round_half_up(pct, 2).alias("pct_queued"),
        )
    )


def spilling_queries(queries: DataFrame, as_of: dt.datetime, n: int = 30) -> DataFrame:
    """Statements that spilled in 7 days, worst remote spill first."""
    q = _recent(queries, as_of, WEEK).where(
        (F.col("bytes_spilled_to_local_storage") > 0) | (F.col("bytes_spilled_to_remote_storage") > 0)
    )
    return (
        q.orderBy(
            F.col("bytes_spilled_to_remote_storage").desc(), F.col("bytes_spilled_to_local_storage").desc(), "query_id"
        )
        .limit(n)
        .select(
            "query_id",
            "warehouse_name",
            "warehouse_size",
            (F.col("bytes_spilled_to_local_storage") / GIB).alias("gb_spilled_local"),
            (F.col("bytes_spilled_to_remote_storage") / GIB).alias("gb_spilled_remote"),
            (F.col("execution_time") / 1000.0).alias("execution_s"),
            "start_time",
        )
    )


def costliest_queries(queries: DataFrame, as_of: dt.datetime, n: int = 30) -> DataFrame:
    """Successful statements in 7 days ranked by estimated credits (unknown sizes cost 0)."""
    q = _recent(queries, as_of, WEEK).where(F.col("execution_status") == "SUCCESS")
    credits = F.col("execution_time") / 3.6e6 * size_rate(F.col("warehouse_size"), 0.0)
    return (
        q.withColumn("estimated_credits", credits)
        .orderBy(F.col("estimated_credits").desc(), "query_id")
        .limit(n)
        .select(
            "query_id",
            preview(F.col("query_text")).alias("query_preview"),
            "user_name",
            "warehouse_name",
            "warehouse_size",
            (F.col("execution_time") / 1000.0).alias("execution_s"),
            "estimated_credits",
            "start_time",
        )
    )


def user_summary(queries: DataFrame, as_of: dt.datetime, n: int = 20) -> DataFrame:
    """Per user, successful SELECTs in 7 days; top ``n`` by mean elapsed time."""
    q = _ok_selects(_recent(queries, as_of, WEEK))
    return (
        q.groupBy("user_name")
        .agg(
            F.count("*").alias("query_count"),
            (F.avg("total_elapsed_time") / 1000.0).alias("avg_elapsed_s"),
            (F.max("total_elapsed_time") / 1000.0).alias("max_elapsed_s"),
            (F.sum("bytes_scanned") / GIB).alias("gb_scanned"),
            F.avg("partitions_scanned").alias("avg_partitions_scanned"),
            F.count_if(F.col("bytes_spilled_to_local_storage") > 0).alias("local_spill_queries"),
        )
        .orderBy(F.col("avg_elapsed_s").desc(), "user_name")
        .limit(n)
    )


def query_diagnosis(queries: DataFrame, ids: DataFrame | None = None, day: dt.date | None = None) -> DataFrame:
    """Unit-converted profile of chosen statements with the first matching cause.

    Statements are chosen by a DataFrame of ``query_id`` (semi-join) or, by
    default, every statement that started on ``day``.
    """
    q = landed_queries(queries)
    if ids is not None:
        q = q.join(ids.select("query_id").distinct(), "query_id", "left_semi")
    elif day is not None:
        q = landed_between(queries, "start_time", day, day + dt.timedelta(days=1))
    queued = F.col("queued_overload_time") + F.col("queued_provisioning_time")
    spilled = F.col("bytes_spilled_to_local_storage") + F.col("bytes_spilled_to_remote_storage")
    cause = (
        F.when((F.col("partitions_total") > 1) & (F.col("partitions_scanned") == F.col("partitions_total")), "full_scan")
        .when(queued > 0.5 * F.col("total_elapsed_time"), "queued")
        .when((F.col("bytes_spilled_to_local_storage") > 0) | (F.col("bytes_spilled_to_remote_storage") > 0), "spill")
    )
    return q.select(
        "query_id",
        (F.col("total_elapsed_time") / 1000.0).alias("elapsed_s"),
        (F.col("compilation_time") / 1000.0).alias("compile_s"),
        (F.col("execution_time") / 1000.0).alias("execution_s"),
        (queued / 1000.0).alias("queued_s"),
        (F.col("bytes_scanned") / GIB).alias("gb_scanned"),
        (spilled / GIB).alias("gb_spilled"),
        F.when(F.col("partitions_total") != 0, 100 * F.col("partitions_scanned") / F.col("partitions_total")).alias("pct_scanned"),
        cause.alias("cause"),
    )


def daily_latency(queries: DataFrame, as_of: dt.datetime, pattern: str | None = None) -> DataFrame:
    """Mean elapsed, execution and queue times per end date and pool over 7 days."""
    q = _recent(queries, as_of, WEEK, col="end_time").where(F.col("warehouse_name").isNotNull())
    if pattern is not None:
        q = q.where(F.lower("query_text").contains(pattern.lower()))
    return q.groupBy(F.to_date("end_time").alias("end_date"), "warehouse_name").agg(
        F.count("*").alias("queries"),
        F.avg("total_elapsed_time").alias("avg_elapsed_ms"),
        F.avg("execution_time").alias("avg_execution_ms"),
        F.avg("queued_overload_time").alias("avg_queued_overload_ms"),
        F.avg("queued_provisioning_time").alias("avg_queued_provisioning_ms"),
    )


def failed_recently(queries: DataFrame, as_of: dt.datetime, span: dt.timedelta, predicate: Column, n: int = 100) -> DataFrame:
    """Newest-first listing of statements matching ``predicate`` within ``span``."""
    q = _recent(queries, as_of, span).where(predicate)
    return (
        q.orderBy(F.col("start_time").desc(), "query_id")
        .limit(n)
        .select(
            "query_id",
            "start_time",
            "user_name",
            "warehouse_name",
            "execution_status",
            preview(F.col("query_text")).alias("query_preview"),
            (F.col("total_elapsed_time") / 1000.0).alias("elapsed_s"),
        )
    )


# Types of insight which tell that the engine skipped partitions by itself.
PRUNING_TYPES = ("AUTO_PRUNING", "SEARCH_INDEX_AND_AUTO_PRUNING")

MONTH = dt.timedelta(days=30)


def _insights(insights: DataFrame, types: Sequence[str] | None, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """Insights of the given types (None: all) in ``span`` before ``as_of``, each once."""
    rows = insights.where(between_ts(F.col("start_time"), as_of - span, as_of))
    if types is not None:
        rows = rows.where(F.col("insight_type_id").isin(list(types)))
    return rows.dropDuplicates(["insight_id"])


def _avg_seconds() -> Column:
    """Mean ``total_elapsed_time`` in seconds; the sum stays exact until it is rounded."""
    exact = F.sum("total_elapsed_time").cast("decimal(20,0)") / (1000 * F.count("total_elapsed_time")).cast("decimal(20,0)")
    return round_half_up(exact, 2)


def _pct_pruned() -> Column:
    """Percent of a statement's partitions that were skipped; NULL when it had none."""
    skipped = 100 * (F.col("partitions_total") - F.col("partitions_scanned"))
    total = F.when(F.col("partitions_total") > 0, F.col("partitions_total"))
    return round_half_up(skipped.cast("decimal(20,0)") / total.cast("decimal(20,0)"), 1)


def insight_hits(insights: DataFrame, as_of: dt.datetime, types: Sequence[str] = PRUNING_TYPES) -> DataFrame:
    """Insights of the last 7 days, newest first, with their messages and suggestions."""
    return (
        _insights(insights, types, as_of, WEEK)
        .select(
            "insight_id", "start_time", "query_id", "warehouse_name", "insight_type_id", "insight_topic", "is_opportunity",
            "message", "suggestions", (F.col("total_elapsed_time") / 1000.0).alias("elapsed_s"),
        )
        .orderBy(F.col("start_time").desc(), "insight_id")
    )


def insight_adoption(insights: DataFrame, as_of: dt.datetime, types: Sequence[str] = PRUNING_TYPES) -> DataFrame:
    """Daily insights, distinct query shapes and mean seconds over 30 days."""
    return _insights(insights, types, as_of, MONTH).groupBy(F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("hits"),
        F.count_distinct("query_parameterized_hash").alias("distinct_shapes"),
        _avg_seconds().alias("avg_elapsed_s"),
    )


def _repeated_shapes(insights: DataFrame, as_of: dt.datetime, types: Sequence[str]) -> DataFrame:
    return (
        _insights(insights, types, as_of, MONTH)
        .groupBy("query_parameterized_hash")
        .agg(
            F.min("warehouse_name").alias("warehouse_name"),
            F.count("*").alias("runs"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
            _avg_seconds().alias("avg_elapsed_s"),
        )
        .where(F.col("runs") > 1)
        .orderBy(F.col("runs").desc(), F.col("query_parameterized_hash").asc_nulls_last())
    )


def insight_shapes(insights: DataFrame, as_of: dt.datetime, types: Sequence[str] = PRUNING_TYPES, n: int = 50) -> DataFrame:
    """Query shapes with more than one insight in 30 days; top ``n`` by runs."""
    return _repeated_shapes(insights, as_of, types).limit(n)


def insight_pruning(
    insights: DataFrame, queries: DataFrame, as_of: dt.datetime, types: Sequence[str] = PRUNING_TYPES, n: int = 50
) -> DataFrame:
    """Insights of 7 days with the share of partitions that their statements skipped; top ``n``, NULLs last.

    Only deliveries of the statements with an insight are de-duplicated.
    """
    rows = _insights(insights, types, as_of, WEEK).select("insight_id", "start_time", "query_id", "warehouse_name", "insight_type_id")
    statements = landed_queries(queries.join(rows.select("query_id").distinct(), "query_id", "left_semi")).select(
        "query_id", "partitions_scanned", "partitions_total", _pct_pruned().alias("pct_pruned"), "bytes_scanned",
        (F.col("execution_time") / 1000.0).alias("execution_s"), preview(F.col("query_text"), 200).alias("query_preview"),
    )
    return (
        rows.join(statements, "query_id")
        .select("insight_id", "start_time", "query_id", "warehouse_name", "insight_type_id", *statements.columns[1:])
        .orderBy(F.col("pct_pruned").desc_nulls_last(), "insight_id")
        .limit(n)
    )


def shape_history(insights: DataFrame, queries: DataFrame, as_of: dt.datetime, query_hash: str | None = None) -> DataFrame:
    """Run-by-run time and pruning of one query shape over 30 days.

    Without ``query_hash`` it is the shape with the most insights of automatic pruning.
    """
    runs = landed_between(queries, "start_time", as_of - MONTH, as_of)
    if query_hash is not None:
        runs = runs.where(F.col("query_parameterized_hash") == query_hash)
    else:
        known = _repeated_shapes(insights, as_of, PRUNING_TYPES).where(F.col("query_parameterized_hash").isNotNull())
        runs = runs.join(known.limit(1).select("query_parameterized_hash"), "query_parameterized_hash", "left_semi")
    return runs.select(
        "query_id", "start_time", (F.col("execution_time") / 1000.0).alias("execution_s"),
        "partitions_scanned", "partitions_total", _pct_pruned().alias("pct_pruned"),
    ).orderBy("start_time", "query_id")


def insight_landscape(insights: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per topic and type in 7 days: insights, distinct query shapes and opportunities."""
    return _insights(insights, None, as_of, WEEK).groupBy("insight_topic", "insight_type_id").agg(
        F.count("*").alias("insights"),
        F.count_distinct("query_parameterized_hash").alias("distinct_hashes"),
        F.count_if(F.col("is_opportunity")).alias("opportunities"),
    )
