"""Layout diagnostics, CSV round trips and plan shape."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from ledgerlens.operators import layout as lay
from ledgerlens.plans import forensics, querylog
from ledgerlens.sources.sinks import export_csv, read_csv


def test_overlaps_and_depth_match_brute_force(spark):
    ranges = [("a", 0, 10), ("b", 5, 15), ("c", 20, 30), ("d", 10, 20), ("e", 40, 50)]
    df = spark.createDataFrame(ranges, "file string, lo long, hi long")
    got = {r.metric: r.value for r in lay.clustering_depth(df).collect()}
    overlaps = [sum(1 for j in ranges if j is not i and j[1] <= i[2] and j[2] >= i[1]) for i in ranges]
    ends = sorted({v for _, lo, hi in ranges for v in (lo, hi)})
    depth = [sum(1 for _, lo, hi in ranges if lo <= v <= hi) for v in ends]
    assert got["files"] == 5
    assert got["mean_overlaps"] == sum(overlaps) / 5
    assert got["mean_depth"] == sum(depth) / len(depth)
    assert got["max_depth"] == max(depth)
    assert list(itertools.islice(ends, 1))


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up texts for the test: commas, quotes, newlines, outer spaces, non-ASCII.
    rows = [("a,b", 'say "hi"', 1.5, dt.datetime(2025, 1, 2, 3, 4, 5, 678901)),
            ("line1\nline2", "  padded  ", None, None),
            ("naïve café ☕", "", 0.1, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "a string, b string, x double, t timestamp_ntz")
    path = export_csv(df, os.path.join(scratch, "x"))
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_extract_returns_the_report(spark, small):
    got = querylog.csv_extract(spark, small).collect()
    want = querylog.costliest_queries(spark, small).collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_key_skew_is_deterministic_and_bounded(spark, medium):
    from ledgerlens.plans.layout import key_skew

    a = key_skew(spark, medium).collect()
    b = key_skew(spark, medium).collect()
    assert a == b and 0 < len(a) <= 10
    assert abs(sum(r.est_share for r in key_skew(spark, medium, fraction=1.0).collect()) - 1.0) < 1e-9 or len(a) == 10


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filters_reach_the_scan(spark, medium):
    plan = _plan(forensics.spend_period_comparison(spark, medium))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    assert "ReadSchema: struct<service_type:string,entity_id:bigint,start_time:timestamp_ntz,credits_used:decimal(18,6)>" in plan


def test_reports_read_only_their_columns(spark, medium):
    plan = _plan(querylog.queue_summary(spark, medium))
    assert "query_text" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_udf_outside_grouped_pandas(spark, medium):
    for df in (forensics.query_fingerprints(spark, medium), forensics.pool_health(spark, medium)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clustered_layout_prunes_files(spark, medium, scratch):
    from ledgerlens.sources.tables import read_table

    path = os.path.join(scratch, "clustered")
    lay.cluster_write(read_table(spark, medium, "query_history"), path, ["start_time"], ["query_id"], files=8)
    stored = spark.read.parquet(path)
    depth = {r.metric: r.value for r in lay.clustering_depth(lay.file_ranges(stored, "start_time")).collect()}
    assert depth["files"] == 8 and depth["mean_overlaps"] <= 2 and depth["mean_depth"] <= 3
    assert stored.count() == read_table(spark, medium, "query_history").count()
    one_day = stored.where(F.col("start_time") >= F.lit("2025-04-30").cast("timestamp_ntz"))
    assert one_day.select(F.col("_metadata.file_path")).distinct().count() <= 2


def test_versions_skip_incomplete_writes(spark, scratch):
    from ledgerlens.sources.sinks import read_latest, versions, write_version

    base = os.path.join(scratch, "dim")
    write_version(spark.range(3), base)
    os.makedirs(os.path.join(base, "v2"))  # a folder left by a failed write, without _SUCCESS
    assert versions(spark, base) == [1]
    path = write_version(spark.range(5), base)
    assert "/v3-" in path and read_latest(spark, base).count() == 5


def test_distinct_by_is_exact_for_small_groups(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.layout import distinct_by

    users = spark.range(19 * 300 * 2).select((F.col("id") % 300).alias("pool"), (F.col("id") % (19 * 300)).alias("user_name"))
    found = distinct_by(users, [F.col("pool")], "user_name", "users")
    assert found.where("users <> 19 OR queries <> 38").count() == 0 and found.count() == 300


def test_file_profile_gives_ranges_and_spread_of_the_table(spark, scratch):
    rows = [(i % 7, None if i % 5 == 0 else f"u{i % 3}") for i in range(60)]
    spark.createDataFrame(rows, "t int, u string").repartition(4, "t").write.parquet(f"{scratch}/profiled")
    stored = spark.read.parquet(f"{scratch}/profiled")
    profile = lay.file_profile(stored, "t", "u")
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert same(lay.profile_ranges(profile), lay.file_ranges(stored, "t"))
    assert same(lay.value_shares(profile, "u"), lay.value_spread(stored, "u"))
    assert {r.u: r.rows for r in lay.value_shares(profile, "u").collect()}[None] == 12
