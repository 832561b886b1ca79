"""Table layout and join diagnostics.

Writing a table range-partitioned and sorted on a time column gives each
file a narrow, ordered span, so min/max statistics let Parquet skip files
for range filters; a Parquet bloom filter on an id column lets point lookups
skip files too.  The diagnostics read per-file minimum and maximum through
the ``_metadata.file_path`` column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import between_ts
from ledgerlens.operators.dedup import landed_queries


def cluster_write(
    df: DataFrame,
    path: str,
    range_cols: Sequence[str],
    lookup_cols: Sequence[str] = (),
    files: int | None = None,
) -> str:
    """Rewrite ``df`` range-partitioned and sorted on ``range_cols`` with bloom filters on ``lookup_cols``.

    Without ``files`` their number follows the data; the filters' size follows the values of each file.
    """
    parts = df.repartitionByRange(files, *range_cols) if files else df.repartitionByRange(*range_cols)
    writer = parts.sortWithinPartitions(*range_cols).write.mode("error").option("parquet.bloom.filter.adaptive.enabled", "true")
    for c in lookup_cols:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return path


def file_ranges(stored: DataFrame, col: str) -> DataFrame:
    """Per stored file: minimum, maximum and row count of ``col`` (one row per file)."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(col).alias("lo"), F.max(col).alias("hi"), F.count("*").alias("rows")
    )


def file_profile(stored: DataFrame, range_col: str, value_col: str) -> DataFrame:
    """Per stored file and value of ``value_col``: minimum and maximum of ``range_col`` and row count.

    One scan that :func:`profile_ranges` and :func:`value_shares` both read.
    """
    return stored.groupBy(F.col("_metadata.file_path").alias("file"), value_col).agg(
        F.min(range_col).alias("lo"), F.max(range_col).alias("hi"), F.count("*").alias("rows")
    )


def profile_ranges(profile: DataFrame) -> DataFrame:
    """The rows of :func:`file_ranges` from a file profile."""
    return profile.groupBy("file").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("rows").alias("rows"))


def _running_count(points: DataFrame, queries: DataFrame, strict: bool) -> DataFrame:
    """For each query value ``q`` (with ``id``): how many point values are ``<= q`` (``< q`` if strict).

    A sorted sweep over the union of points and queries: at equal values,
    points sort first for ``<=`` and last for ``<``.  The inputs are per-file
    summaries, so the ordered window sees two rows per file.
    """
    p = points.select(F.col("v"), F.lit(None).cast("string").alias("id"), F.lit(1).alias("is_point"))
    q = queries.select(F.col("v"), F.col("id"), F.lit(0).alias("is_point"))
    tie = F.col("is_point").asc() if strict else F.col("is_point").desc()
    w = Window.orderBy(F.col("v"), tie).rowsBetween(Window.unboundedPreceding, 0)
    swept = p.unionByName(q).withColumn("n", F.sum("is_point").over(w))
    return swept.where(F.col("is_point") == 0).select("id", "v", "n")


def clustering_depth(ranges: DataFrame) -> DataFrame:
    """Mean overlaps and mean depth of per-file ``[lo, hi]`` ranges.

    overlaps(file) = other files whose range intersects it
                   = #(lo_j <= hi_i) - #(hi_j < lo_i) - 1;
    depth(v) = files covering endpoint v = #(lo_j <= v) - #(hi_j < v), over
    distinct endpoints.  Both come from sorted sweeps, never from file pairs.
    Poor clustering: mean overlaps above 5 or mean depth above 3.
    """
    r = ranges.select(F.col("file").alias("id"), "lo", "hi")
    los = r.select(F.col("lo").alias("v"))
    his = r.select(F.col("hi").alias("v"))
    le_hi = _running_count(los, r.select("id", F.col("hi").alias("v")), strict=False).select("id", F.col("n").alias("a"))
    lt_lo = _running_count(his, r.select("id", F.col("lo").alias("v")), strict=True).select("id", F.col("n").alias("b"))
    overlaps = le_hi.join(lt_lo, "id").select((F.col("a") - F.col("b") - 1).alias("overlaps"))
    ends = los.unionByName(his).distinct().select(F.col("v").cast("string").alias("id"), "v")
    cover_le = _running_count(los, ends, strict=False).select("id", F.col("n").alias("a"))
    cover_lt = _running_count(his, ends, strict=True).select("id", F.col("n").alias("b"))
    depth = cover_le.join(cover_lt, "id").select((F.col("a") - F.col("b")).alias("depth"))
    o = overlaps.agg(F.avg("overlaps").alias("mean_overlaps"), F.count("*").alias("files"))
    d = depth.agg(F.avg("depth").alias("mean_depth"), F.max("depth").alias("max_depth"))
    return o.select(
        F.lit("files").alias("metric"), F.col("files").cast("double").alias("value")
    ).unionByName(o.select(F.lit("mean_overlaps").alias("metric"), F.col("mean_overlaps").alias("value"))).unionByName(
        d.select(F.lit("mean_depth").alias("metric"), F.col("mean_depth").alias("value"))
    ).unionByName(d.select(F.lit("max_depth").alias("metric"), F.col("max_depth").cast("double").alias("value")))


def value_spread(stored: DataFrame, col: str) -> DataFrame:
    """Per value: its share of rows against its share of files.

    A point-lookup filter helps only when few files hold the value.
    """
    return value_shares(stored.groupBy(F.col("_metadata.file_path").alias("file"), col).agg(F.count("*").alias("rows")), col)


def value_shares(profile: DataFrame, col: str) -> DataFrame:
    """The rows of :func:`value_spread` from row counts per file and value."""
    per = profile.groupBy(col).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))
    total_rows = profile.agg(F.sum("rows")).scalar()
    total_files = profile.agg(F.count_distinct("file")).scalar()
    return per.select(
        col,
        "rows",
        "files",
        (F.col("rows") / total_rows).alias("row_share"),
        (F.col("files") / total_files).alias("file_share"),
    )


def selective_scans(queries: DataFrame, as_of: dt.datetime = dt.datetime(2025, 5, 1)) -> DataFrame:
    """Counts for range, point, IN-list, combined and recent-window lookups (one pass)."""
    q = landed_queries(queries)
    in_range = between_ts(F.col("start_time"), dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1))
    point = F.col("user_name") == "SVC_DASHBOARD"
    in_list = (F.col("warehouse_name") == "BI_DASHBOARD_WH") | F.col("warehouse_name").endswith("_WH_00001")
    recent = between_ts(F.col("start_time"), as_of - dt.timedelta(days=7), as_of)
    return q.agg(
        F.count_if(in_range).alias("range_count"),
        F.count_if(point).alias("point_count"),
        F.count_if(in_list).alias("in_list_count"),
        F.count_if(in_range & point & in_list).alias("combined_count"),
        F.count_if(recent).alias("recent_count"),
    )


def prefiltered_join(fact: DataFrame, dim: DataFrame, fact_filter: Column, dim_filter: Column, key: str) -> DataFrame:
    """Filter both sides before joining.

    The filtered dimension is usually small; adaptive execution measures it
    at run time and broadcasts it when under the broadcast threshold
    (otherwise the join shuffles), so the large fact is never the build side.
    """
    return fact.where(fact_filter).join(dim.where(dim_filter), key, "inner")


def key_skew(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 17, n: int = 10) -> DataFrame:
    """Estimate from a Bernoulli sample which keys dominate a table.

    Per key: ``est_rows = kept / fraction`` and ``est_share = kept / all kept``.
    The share divides by a total over the per-key counts (one row per key).
    """
    kept = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    per = kept.groupBy(key).agg(F.count("*").alias("kept"))
    total = F.sum("kept").over(Window.partitionBy())
    return (
        per.select(key, (F.col("kept") / fraction).alias("est_rows"), (F.col("kept") / total).alias("est_share"))
        .orderBy(F.col("est_share").desc(), key)
        .limit(n)
    )


def distinct_by(df: DataFrame, keys: Sequence[Column], col: str, name: str) -> DataFrame:
    """Exact row and distinct-value counts per group.

    Rows are first counted per group and value, which shrinks them before the shuffle and spreads a
    group of many values over tasks.
    """
    single = df.groupBy(*keys, F.col(col).alias("_value")).agg(F.count("*").alias("_rows"))
    names = [c for c in single.columns if c not in ("_value", "_rows")]
    return single.groupBy(*names).agg(F.sum("_rows").alias("queries"), F.count("_value").alias(name))
