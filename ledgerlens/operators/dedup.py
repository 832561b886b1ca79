"""De-duplication on read.

Telemetry and change feeds are delivered at least once.  ``latest_per_key``
keeps the newest row of each key with a ranked window; Spark plans the
``row_number() == 1`` filter as a partial top-1 before the shuffle
(``WindowGroupLimit``), so only one candidate per key and task crosses the
network even for a key that holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import between_ts, ts_lit


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give descending columns for "latest")."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


# Among deliveries with the same ``loaded_at``, prefer the most complete copy:
# these narrow columns are compared in order, non-NULL before NULL.  The
# query text is left out so reports that do not show it never read it.
QUERY_TIE_COLUMNS = [
    "query_parameterized_hash", "warehouse_name", "warehouse_size", "database_name", "schema_name",
    "rows_produced", "execution_status", "user_name", "execution_time",
]


def query_tie_break() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in QUERY_TIE_COLUMNS]


# The landed query log is stored by the date of ``loaded_at``, in this column.
LOADED_DATE = "loaded_date"

# A stored log with this column has each query id once.
ONCE = "stored_once"


def landed_queries(query_history: DataFrame) -> DataFrame:
    """Each ``query_id`` once: the delivery with the latest ``loaded_at``.

    Re-deliveries may differ in any column, so this runs before any filter on other columns.
    A log that was stored with each id once is returned as it is.
    """
    if ONCE in query_history.columns:
        return query_history
    return latest_per_key(query_history, ["query_id"], [F.col("loaded_at").desc(), *query_tie_break()])


def landed_between(query_history: DataFrame, col: str, lo, hi) -> DataFrame:
    """Each ``query_id`` once (latest delivery), kept when its ``col`` (start or end) is in ``[lo, hi)``.

    Exact and cheaper than de-duplicating the whole log: an id whose latest
    delivery lies in the range has some delivery in the range, so the ids
    are first found with a filter that reaches the Parquet scan, and only
    their deliveries are de-duplicated.  A small id set is broadcast by
    adaptive execution (or turned into a runtime Bloom filter on the log);
    otherwise the semi-join shuffles by ``query_id``, which the window reuses.

    In the landed log a delivery with a load date was loaded after its end, so those from before the
    date of ``lo`` can't decide, and their files are not read.  Only ids that were also delivered
    without a date, which is rare, need all their deliveries.
    """
    in_range = between_ts(F.col(col), lo, hi)
    if LOADED_DATE in query_history.columns:
        undated = F.col(LOADED_DATE).isNull()
        recent = query_history.where((F.col(LOADED_DATE) >= F.to_date(ts_lit(lo))) | undated)
        if ONCE in query_history.columns:
            return recent.where(in_range)
        early = query_history.where(undated).select("query_id")
        if not early.isEmpty():
            older = query_history.where(F.col(LOADED_DATE) < F.to_date(ts_lit(lo)))
            recent = recent.unionByName(older.join(early.distinct(), "query_id", "left_semi"))
        query_history = recent
    ids = query_history.where(in_range).select("query_id").distinct()
    rows = query_history.join(ids, "query_id", "left_semi")
    return landed_queries(rows).where(in_range)


def metering_once(metering: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in ``entity_id`` and ``start_time`` are copies: keep one.

    Copies are identical rows, so with ``cols`` (the columns a job uses) this
    is a ``distinct`` over those columns plus the key: a hash aggregate with
    map-side partial aggregation that reads only those columns.  Without
    ``cols`` it keeps every column via ``dropDuplicates``.  Filters on
    ``start_time`` commute with both, so they still reach the scan.
    """
    if cols is None:
        return metering.dropDuplicates(["entity_id", "start_time"])
    keep = ["entity_id", "start_time", *[c for c in cols if c not in ("entity_id", "start_time")]]
    return metering.select(*keep).distinct()


def latest_orders(shop_orders: DataFrame) -> DataFrame:
    """Latest captured state per order: greatest ``updated_at``, then ``ingested_at``."""
    return latest_per_key(
        shop_orders, ["order_id"], [F.col("updated_at").desc(), F.col("ingested_at").desc()]
    )


def latest_customers(shop_customers: DataFrame) -> DataFrame:
    """Latest row per customer (greatest ``updated_at``; equal ones are copies)."""
    return latest_per_key(shop_customers, ["customer_id"], [F.col("updated_at").desc()])
