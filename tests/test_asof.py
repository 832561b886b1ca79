"""As-of lookups against a plain search through all values."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlens.operators.asof import asof_fill

FACTS, VALUES = "id long, k string, t timestamp_ntz", "k string, at timestamp_ntz, v double"


def _rows(seed: int, n: int, span: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    time = lambda: None if rng.random() < 0.05 else dt.datetime(2025, 3, 30) + dt.timedelta(seconds=rng.randrange(span), microseconds=rng.choice([0, 1, 999_999]))
    key = lambda: rng.choice(["hot", "hot", "hot", "b", "", None])
    facts = [(i, key(), time()) for i in range(n)]
    values = [(key(), time(), rng.choice([None, 1.0, 2.5, -3.0, float(i)])) for i in range(n)]
    return facts + facts[:5], values + values[:5]


@pytest.mark.parametrize("span, slice_seconds", [(50, 60), (3600, 60), (3600, 7), (86_400 * 3, 60)])
def test_latest_value_equals_a_plain_search(spark, span, slice_seconds):
    facts, values = _rows(span + slice_seconds, 150, span)
    got = asof_fill(spark.createDataFrame(facts, FACTS), spark.createDataFrame(values, VALUES), ["k"], "t", "at", "v", slice_seconds)

    def latest(k, t):
        known = [(at, v) for other, at, v in values if None not in (k, t, at, v) and other == k and at <= t]
        return max(known)[1] if known else None

    order = lambda rows: sorted(rows, key=str)
    assert got.columns == ["id", "k", "t", "v"]
    assert order(map(tuple, got.collect())) == order((i, k, t, latest(k, t)) for i, k, t in facts)


def test_empty_tables(spark):
    facts, values = _rows(1, 20, 100)
    none = spark.createDataFrame([], FACTS), spark.createDataFrame([], VALUES)
    assert asof_fill(none[0], spark.createDataFrame(values, VALUES), ["k"], "t", "at", "v").count() == 0
    assert {r.v for r in asof_fill(spark.createDataFrame(facts, FACTS), none[1], ["k"], "t", "at", "v").collect()} == {None}


def test_dates(spark):
    facts = spark.createDataFrame([("EUR", dt.date(2025, 1, 6)), ("EUR", dt.date(2025, 1, 1))], "k string, day date")
    rates = spark.createDataFrame([("EUR", dt.date(2025, 1, 3), 1.1), ("EUR", dt.date(2025, 1, 6), None)], "k string, on date, rate double")
    assert {r.day.day: r.rate for r in asof_fill(facts, rates, ["k"], "day", "on", "rate").collect()} == {6: 1.1, 1: None}
