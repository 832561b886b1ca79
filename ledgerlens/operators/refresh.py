"""Incremental refresh of derived tables, frozen history, and refresh-log reports.

A change set is the rows of a snapshot diff plus ``op`` in {insert, delete};
an update is one of each.  Each refresh function takes the stored result and
the changes and touches only what changed; its output equals a full
recompute over the new inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import between_ts, micros_between, trunc_ts, ts_lit


# ------------------------------------------------------------- change sets
def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Multiset difference both ways: rows only in ``new`` are inserts, only in ``old`` deletes.

    Equal rows (NULL equals NULL) are grouped once, new ones counted up and old ones down, so each
    snapshot is read once and repeated rows are handled exactly.
    """
    cols = old.columns
    signed = new.select(*cols, F.lit(1).alias("_n")).unionByName(old.select(*cols, F.lit(-1).alias("_n")))
    surplus = signed.groupBy(*cols).agg(F.sum("_n").cast("int").alias("_n")).where("_n <> 0")
    op = F.when(F.col("_n") > 0, "insert").otherwise("delete")
    return surplus.select(*cols, F.explode(F.array_repeat(op, F.abs("_n"))).alias("op"))


def _side(changes: DataFrame, op: str) -> DataFrame:
    return changes.where(F.col("op") == op).drop("op")


def refresh_rowwise(result: DataFrame, changes: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Refresh a row-wise derived table (projection, filter, union-all, flatten).

    For such ``fn``, ``fn(new) = fn(old) - fn(deleted) + fn(inserted)`` as
    multisets, so only the changed rows go through ``fn``.  Stored rows that
    equal no removed one stay where they are while the removed ones are few
    enough to broadcast.
    """
    cols = result.columns
    removed = fn(_side(changes, "delete")).select(*cols)
    added = fn(_side(changes, "insert")).select(*cols)
    gone = removed.distinct()
    left = only_touched(result, gone, cols).exceptAll(removed)
    return keep_untouched(result, gone, cols).unionByName(left).unionByName(added)


def touched_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present in a change set (from both inserted and deleted rows)."""
    return changes.select(*keys).distinct()


def keep_untouched(result: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``result`` whose key is not in ``touched`` (NULL keys compare equal)."""
    t = touched.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        c = result[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return result.join(t, cond, "left_anti")


def only_touched(df: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``touched`` (NULL keys compare equal)."""
    t = touched.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return df.join(t, cond, "left_semi")


def refresh_by_key(
    result: DataFrame,
    source_new: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refresh a per-key derived table (aggregate, DISTINCT, partitioned window, latest row).

    Only groups whose key appears in the change set are recomputed from the
    new source; the rest of the stored result is kept.  A group left with no
    source rows produces no row, so it vanishes.
    """
    touched = touched_keys(changes, keys)
    recomputed = fn(only_touched(source_new, touched, keys))
    return keep_untouched(result, touched, keys).unionByName(recomputed.select(*result.columns))


def refresh_join(
    result: DataFrame,
    left_new: DataFrame,
    right_new: DataFrame,
    left_changes: DataFrame,
    right_changes: DataFrame,
    keys: Sequence[str],
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Refresh a join by re-joining only keys changed on either side."""
    touched = touched_keys(left_changes, keys).unionByName(touched_keys(right_changes, keys)).distinct()
    fresh = join(only_touched(left_new, touched, keys), only_touched(right_new, touched, keys))
    return keep_untouched(result, touched, keys).unionByName(fresh.select(*result.columns))


# ----------------------------------------------------------- frozen history
def refresh_frozen(stored: DataFrame | None, fresh: DataFrame, frozen: Column) -> DataFrame:
    """Keep stored rows where ``frozen`` holds; take fresh rows elsewhere.

    On the first run (``stored`` is None) everything comes from ``fresh``.
    Later runs never rewrite frozen rows, even when the source changed, and
    never add a frozen-region row that was not stored.  A NULL predicate
    counts as not frozen.
    """
    is_frozen = F.coalesce(frozen, F.lit(False))
    if stored is None:
        return fresh.withColumn("is_frozen", is_frozen)
    kept = stored.drop("is_frozen").where(is_frozen).withColumn("is_frozen", F.lit(True))
    live = fresh.where(~is_frozen).withColumn("is_frozen", F.lit(False))
    return kept.unionByName(live)


def backfill_frozen(history: DataFrame, fresh: DataFrame, frozen: Column) -> DataFrame:
    """Seed the frozen region from an existing history table.

    Columns the history lacks are NULL on its rows; live rows come from
    ``fresh`` with every column filled.
    """
    is_frozen = F.coalesce(frozen, F.lit(False))
    old = history.where(is_frozen).withColumn("is_frozen", F.lit(True))
    live = fresh.where(~is_frozen).withColumn("is_frozen", F.lit(False))
    return old.unionByName(live, allowMissingColumns=True).select(*fresh.columns, "is_frozen")


# ------------------------------------------------------- refresh-log reports
def refresh_durations(log: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Whole seconds per successful refresh: count, mean and max per table."""
    ok = log.where(
        (F.col("state") == "SUCCEEDED")
        & F.col("refresh_end_time").isNotNull()
        & between_ts(F.col("refresh_start_time"), as_of - dt.timedelta(days=days), as_of)
    )
    secs = F.timestamp_diff("SECOND", trunc_ts("second", "refresh_start_time"), trunc_ts("second", "refresh_end_time"))
    return ok.withColumn("s", secs).groupBy("name").agg(
        F.count("*").alias("refreshes"),
        F.avg("s").alias("avg_seconds"),
        F.max("s").cast("bigint").alias("max_seconds"),
    )


def failed_refreshes(log: DataFrame, as_of: dt.datetime, span: dt.timedelta = dt.timedelta(days=7), alert_window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Failed refreshes in ``span``; ``alert_due`` when one started in the last ten minutes.

    The alert flag is a scalar subquery over the same log, so no row is
    joined or collected.
    """
    failed = log.where(F.col("state") == "FAILED")
    recent = failed.where(between_ts(F.col("refresh_start_time"), as_of - alert_window, as_of))
    alert = recent.agg((F.count("*") > 0).alias("a")).scalar()
    return failed.where(between_ts(F.col("refresh_start_time"), as_of - span, as_of)).select(
        "name", "refresh_start_time", "refresh_end_time", "state_code", "state_message", alert.alias("alert_due")
    )


def freshness_attainment(log: DataFrame) -> DataFrame:
    """Per table: gaps between successive successes and the share of time within its goal.

    The goal is the table's largest ``target_lag_sec``.  Both windows share
    the partitioning by table, so the log is shuffled once.
    """
    ok = log.where((F.col("state") == "SUCCEEDED") & F.col("refresh_end_time").isNotNull())
    by_name = Window.partitionBy("name")
    prev_end = F.lag("refresh_end_time").over(by_name.orderBy("refresh_end_time"))
    gap_s = micros_between(prev_end, F.col("refresh_end_time")) / 1e6
    gaps = ok.select("name", F.max("target_lag_sec").over(by_name).alias("goal"), gap_s.alias("gap_s"))
    per = gaps.groupBy("name").agg(
        F.max("goal").alias("target_lag_sec"),
        F.count("gap_s").alias("n"),
        F.avg("gap_s").alias("mean_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
        F.sum("gap_s").alias("total"),
        F.sum(F.when(F.col("gap_s").isNotNull(), F.least(F.col("gap_s"), F.col("goal").cast("double")))).alias("within"),
    )
    attainment = F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("within") / F.col("total"))
    return per.where(F.col("n") >= 1).select(
        "name",
        "target_lag_sec",
        "mean_gap_s",
        "max_gap_s",
        attainment.alias("attainment"),
        (attainment < 1).alias("breach"),
    )


def full_refresh_audit(log: DataFrame) -> DataFrame:
    """Tables recorded as refreshing fully, with the recorded reason and count."""
    return log.where(F.col("refresh_mode") == "FULL").groupBy("name", "refresh_mode_reason").agg(
        F.count("*").alias("refreshes")
    )


def frozen_before(col: str, cutoff: dt.date) -> Column:
    """Frozen predicate: ``col`` (a date) before ``cutoff``."""
    return F.col(col) < F.lit(cutoff)


def ingested_before(cutoff: dt.datetime, col: str = "ingested_at") -> Column:
    return F.col(col) < ts_lit(cutoff)
