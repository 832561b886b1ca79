"""Key checks, merges and surrogate keys on small tables with broken keys."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlens.operators import integrity as ig


def test_join_fanout_counts_every_duplicate_match(spark):
    dim = spark.createDataFrame([(1, "EMEA"), (2, "APAC"), (2, "AMER")], "customer_id long, region string")
    fact = spark.createDataFrame([(1, 1, 100), (2, 2, 200), (3, 2, 300)], "sale_id long, customer_id long, amount long")
    row = ig.join_fanout(fact, dim, "customer_id", "amount").collect()[0]
    assert (row.base_rows, row.base_notional, row.joined_rows, row.joined_notional) == (3, 600, 5, 1100)
    assert row.inflated_rows == 2


def test_orphans_include_null_keys(spark):
    parent = spark.createDataFrame([(1,), (2,)], "account_id long")
    child = spark.createDataFrame([(10, 1), (11, None), (12, 9), (12, 9)], "trade_id long, account_id long")
    got = sorted((r.trade_id, r.account_id) for r in ig.orphan_keys(child, parent, "account_id").collect())
    assert got == [(11, None), (12, 9), (12, 9)]


def test_assert_keys_fails_on_repeat_and_passes_otherwise(spark):
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert ig.assert_keys(ok, ["id"], "t").count() == 2
    bad = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, v string")
    with pytest.raises(PySparkException, match=r"duplicate key in t\(id\): 1"):
        ig.assert_keys(bad, ["id"], "t").collect()


def test_check_columns_counts_each_rule(spark):
    df = spark.createDataFrame([("pending", 1), (None, None), ("Pending", 2), ("shipped", 3)], "status string, amount int")
    got = {(r.rule, r.column_name): r.violations for r in ig.check_columns(df, ["status", "amount"], {"status": ["pending", "shipped"]}).collect()}
    assert got == {("not_null", "status"): 1, ("not_null", "amount"): 1, ("accepted_values", "status"): 1}


def test_upsert_is_idempotent_and_insert_only_never_updates(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id long, v string")
    source = spark.createDataFrame([(1, "new", 1), (1, "newer", 2), (3, "add", 1)], "id long, v string, seq int")
    order = [F.col("seq").desc()]
    first = ig.merge_upsert(target, source, ["id"], order).select("id", "v")
    again = ig.merge_upsert(first, source, ["id"], order).select("id", "v")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect())) == [(1, "newer"), (2, "keep"), (3, "add")]
    inserted = ig.merge_insert_only(target, spark.createDataFrame([(1, "x"), (3, "y"), (3, "z")], "id long, v string"), ["id"])
    assert sorted(map(tuple, inserted.collect())) == [(1, "old"), (2, "keep"), (3, "y"), (3, "z")]


def test_surrogate_keys_are_gap_free_and_stable(spark):
    first = spark.createDataFrame([(i,) for i in (50, 10, 30, 10)], "k long").repartition(3)
    keys = ig.assign_surrogate_keys(None, first, "k", "sk")
    assert sorted(map(tuple, keys.collect())) == [(10, 1), (30, 2), (50, 3)]
    more = spark.createDataFrame([(i,) for i in (5, 30, 70, 60)], "k long").repartition(4)
    reloaded = dict(map(tuple, ig.assign_surrogate_keys(keys, more, "k", "sk").collect()))
    assert reloaded == {10: 1, 30: 2, 50: 3, 5: 4, 60: 5, 70: 6}


def test_number_rows_over_many_partitions_matches_a_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = ig.number_rows(df, ["k"], "n", base=100).select("k", "n").collect()
    assert all(r.n == r.k + 101 for r in got) and len(got) == 5000


def test_audit_marks_failing_keys_for_demotion(spark):
    users = spark.createDataFrame([(1,), (1,), (None,)], "user_id long")
    accounts = spark.createDataFrame([(10, 1), (11, 2)], "account_id long, user_id long")
    specs = [
        ig.KeySpec("users", "PRIMARY KEY", "user_id"),
        ig.KeySpec("accounts", "FOREIGN KEY", "user_id", "users", "user_id"),
        ig.KeySpec("users", "NOT NULL", "user_id"),
    ]
    got = {(r.table_name, r.constraint_type): (r.violations, r.demote) for r in ig.audit_constraints({"users": users, "accounts": accounts}, specs).collect()}
    assert got == {("users", "PRIMARY KEY"): (1, True), ("accounts", "FOREIGN KEY"): (1, True), ("users", "NOT NULL"): (1, True)}


def test_star_reload_keeps_keys_and_adds_no_dimension_rows(spark, small, scratch):
    import os

    from ledgerlens.plans.star import load_star
    from ledgerlens.sources.sinks import versions

    target = os.path.join(scratch, "star")
    first = load_star(spark, small, target)
    second = load_star(spark, small, target)
    for dim in ("dim_date", "dim_security", "dim_user", "dim_account"):
        assert versions(spark, f"{target}/{dim}") == [1, 2]
        assert sorted(map(tuple, first[dim].collect())) == sorted(map(tuple, second[dim].collect()))
    assert sorted(map(tuple, first["portfolio_pnl"].collect())) == sorted(map(tuple, second["portfolio_pnl"].collect()))
