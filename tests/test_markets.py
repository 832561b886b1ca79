"""Indicators and finance measures against plain-Python recursions and worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import finance as fin
from ledgerlens.operators import indicators as ind

BARS = "ticker string, price_date date, open double, high double, low double, close double, volume long"


def bars(spark, closes, ticker="AAA", start=dt.date(2024, 1, 1)):
    rows = [(ticker, start + dt.timedelta(days=i), c, c, c, c, 100 + i) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def ema(values, span):
    a = 2 / (span + 1)
    out, prev = [], None
    for v in values:
        prev = v if prev is None else a * v + (1 - a) * prev
        out.append(prev)
    return out


def test_macd_matches_recursion(spark):
    closes = [10 + ((i * 37) % 11) * 0.5 for i in range(80)]
    got = ind.macd(bars(spark, closes)).orderBy("price_date").collect()
    line = [f - s for f, s in zip(ema(closes, 12), ema(closes, 26))]
    sig = ema(line, 9)
    assert [r.macd_line for r in got] == pytest.approx(line)
    assert [r.signal_line for r in got] == pytest.approx(sig)
    assert all(r.trend == ("BULLISH" if r.macd_line > r.signal_line else "BEARISH") for r in got)


def test_rsi_simple_means_and_zero_loss(spark):
    closes = [float(i) for i in range(1, 20)]
    got = ind.rsi(bars(spark, closes)).orderBy("price_date").collect()
    assert [r.rsi14 for r in got[:14]] == [None] * 14
    assert got[14].rsi14 == 100.0 and got[14].signal == "OVERBOUGHT"


def test_moving_averages_need_full_windows(spark):
    got = ind.moving_averages(bars(spark, [float(i) for i in range(1, 25)])).orderBy("price_date").collect()
    assert got[18].sma20 is None and got[18].vs_sma20 == "BELOW"
    assert got[19].sma20 == pytest.approx(10.5) and got[19].vs_sma20 == "ABOVE"


def test_drawdown_from_peak(spark):
    got = fin.price_drawdown(
        spark.createDataFrame(
            [("X", dt.date(2024, 1, d), c, dt.datetime(2024, 1, d)) for d, c in [(1, 100000.0), (2, 80000.0), (3, 90000.0)]],
            "ticker string, price_date date, close double, ingested_at timestamp_ntz",
        ).withColumn("source", F.lit("feed_a"))
    ).orderBy("price_date").collect()
    assert [round(r.drawdown, 6) for r in got] == [0.0, 0.2, 0.1]
    assert [round(r.max_drawdown, 6) for r in got] == [0.0, 0.2, 0.2]


TRADES = (
    "trade_id long, account_id long, ticker string, side string, quantity long, price decimal(18,4), "
    "notional decimal(18,2), commission decimal(18,2), trade_date date, ingested_at timestamp_ntz"
)


def test_cost_basis_worked_examples(spark):
    t = dt.datetime(2024, 1, 1)
    trades = spark.createDataFrame(
        [
            (1, 1, "aaa", "BUY", 50, Decimal("180"), Decimal("9000"), None, dt.date(2024, 1, 1), t),
            (2, 1, "AAA", " buy ", 50, Decimal("200"), Decimal("10000"), None, dt.date(2024, 1, 2), t),
            (3, 2, "BBB", "BUY", 100, Decimal("190"), Decimal("19000"), Decimal("10"), dt.date(2024, 1, 1), t),
            (4, 2, "BBB", "SELL", 100, Decimal("200"), Decimal("20000"), Decimal("10"), dt.date(2024, 1, 2), t),
        ],
        TRADES,
    )
    prices = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 2), 200.0, t, "feed_a"), ("BBB", dt.date(2024, 1, 2), 200.0, t, "feed_a")],
        "ticker string, price_date date, close double, ingested_at timestamp_ntz, source string",
    )
    got = {r.account_id: r for r in fin.cost_basis_pnl(trades, prices).collect()}
    assert got[1].avg_buy_price == 190.0
    assert got[2].realized == 1000.0 and got[2].net_pnl == 980.0
    assert got[2].return_pct == pytest.approx(5.157894736842105)


def test_business_days_skip_weekends(spark):
    days = [dt.date(2024, 1, d) for d in (1, 4, 5, 6, 7)]  # Mon, Thu, Fri, Sat, Sun
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.s for r in df.select(fin.add_business_days(F.col("d"), 2).alias("s")).collect()]
    assert got == [dt.date(2024, 1, 3), dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 9), dt.date(2024, 1, 9)]
    one = df.select(fin.add_business_days(F.col("d"), 1).alias("s")).collect()[0].s
    assert one == dt.date(2024, 1, 2)


def test_asof_fill_takes_latest_rate_on_or_before(spark):
    facts = spark.createDataFrame([("EUR", dt.date(2024, 1, 5), 10.0), ("EUR", dt.date(2024, 1, 1), 10.0)], "currency string, as_of date, amount double")
    rates = spark.createDataFrame([("EUR", dt.date(2024, 1, 1), 1.1), ("EUR", dt.date(2024, 1, 5), 1.2)], "currency string, rate_date date, rate double")
    got = {r.as_of: r.base_amount for r in fin.to_base_currency(facts, rates).collect()}
    assert got == {dt.date(2024, 1, 1): pytest.approx(11.0), dt.date(2024, 1, 5): pytest.approx(12.0)}


def test_split_preserves_value(spark):
    holdings = spark.createDataFrame([(1, "X", dt.date(2024, 1, 1), 10.0, 200.0)], "account_id long, ticker string, as_of date, quantity double, cost_price double")
    actions = spark.createDataFrame([("X", dt.date(2024, 2, 1), "split", 2.0, None)], "ticker string, ex_date date, kind string, ratio double, amount double")
    r = fin.apply_corporate_actions(holdings, actions).collect()[0]
    assert (r.adjusted_quantity, r.adjusted_price) == (20.0, 100.0)


def test_snapshot_equals_latest_rows_of_each_indicator(spark, medium):
    from ledgerlens.operators.dedup import latest_per_key
    from ledgerlens.operators.star import price_bars
    from ledgerlens.sources.tables import read_table

    prices = read_table(spark, medium, "daily_prices")
    bars = price_bars(prices)
    keys = ["ticker", "price_date"]
    parts = (
        ind.moving_averages(bars)
        .join(ind.rsi(bars).withColumnRenamed("signal", "rsi_signal"), keys)
        .join(ind.macd(bars), keys)
        .join(ind.support_resistance(bars), keys)
        .join(ind.volume_signal(bars).withColumnRenamed("signal", "volume_signal"), keys)
        .join(ind.monthly_change(bars), keys)
    )
    want = {r.ticker: r for r in latest_per_key(parts, ["ticker"], [F.col("price_date").desc()]).collect()}
    got = {r.ticker: r for r in ind.technical_snapshot(prices).collect()}
    assert set(got) == set(want)
    for t, g in got.items():
        w = want[t]
        assert g.price_date == w.price_date and g.rsi14 == w.rsi14 and g.rsi_signal == w.rsi_signal
        assert g.vs_sma20 == w.vs_sma20 and g.volume_signal == w.volume_signal and g.trend == w.trend
        assert g.sma20 == pytest.approx(round(w.sma20, 2)) if w.sma20 is not None else g.sma20 is None
        assert g.macd_line == pytest.approx(round(w.macd_line, 4))
        assert g.change_pct == pytest.approx(round(w.change_pct, 2))
        assert g.support == pytest.approx(round(w.support, 2)) if w.support is not None else g.support is None


def test_mark_to_market_matches_brute_force(spark):
    t0 = dt.datetime(2024, 1, 1)
    trades = spark.createDataFrame(
        [
            (1, 1, "aaa", "BUY", 10, Decimal("1"), Decimal("10"), None, dt.date(2024, 1, 2), t0),
            (2, 1, "AAA", "SELL", 4, Decimal("1"), Decimal("4"), None, dt.date(2024, 1, 4), t0),
            (3, 1, "BBB", "BUY", 5, Decimal("1"), Decimal("5"), None, dt.date(2024, 1, 3), t0),
            (4, 2, "AAA", "SHORT", 7, Decimal("1"), Decimal("7"), None, dt.date(2024, 1, 1), t0),
        ],
        TRADES,
    )
    price_rows = [("AAA", dt.date(2024, 1, d), c, t0, "feed_a") for d, c in [(1, 1.0), (2, 2.0), (3, None), (4, 4.0)]]
    price_rows += [("BBB", dt.date(2024, 1, 4), 10.0, t0, "feed_a")]
    prices = spark.createDataFrame(price_rows, "ticker string, price_date date, close double, ingested_at timestamp_ntz, source string")
    got = {(r.account_id, r.value_date.day): r.market_value for r in fin.mark_to_market(trades, prices, dt.date(2024, 1, 4)).collect()}
    # Account 1: AAA 10 from the 2nd, 6 from the 4th; BBB 5 from the 3rd, first priced on the 4th.
    assert got == {(1, 2): 20.0, (1, 3): 20.0, (1, 4): 6 * 4.0 + 5 * 10.0, (2, 1): 0.0, (2, 2): 0.0, (2, 3): 0.0, (2, 4): 0.0}


def test_closed_positions_are_held_for_no_date(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, "A", "BUY", 5, day(2)), (1, "A", "SELL", 5, day(4)), (1, "A", "SHORT", 9, day(5)), (1, "A", "SELL", 2, day(8)), (1, "B", "BUY", 1, day(3)), (1, "B", "SELL", 1, day(3))]
    trades = spark.createDataFrame(rows, "account_id long, ticker string, _side string, quantity long, trade_date date")
    periods = sorted(tuple(r) for r in fin.holding_periods(trades).collect())
    assert periods == [(1, "A", -2, day(8), None), (1, "A", 5, day(2), day(4))]


def test_units_of_nothing_have_no_value(spark):
    values = spark.createDataFrame([(1, dt.date(2024, 1, 2), 50.0), (2, dt.date(2024, 1, 2), 7.0), (3, dt.date(2024, 1, 2), 7.0)], "account_id long, value_date date, market_value double")
    accounts = spark.createDataFrame([(1, 1234.5), (1, 1234.5), (2, 0.0)], "account_id long, opening_balance double").withColumn("opening_balance", F.col("opening_balance").cast("decimal(18,2)"))
    found = {r.account_id: (float(r.units), r.unit_value) for r in fin.unit_value(values, accounts).collect()}
    assert found == {1: (12.345, pytest.approx(50 / 12.345)), 2: (0.0, None)}


def test_macd_is_a_fold_without_python(spark):
    closes = [10.0, 11.0, 9.5, 12.0, 12.5, 7.0]
    bars = spark.createDataFrame([("T", dt.date(2024, 1, 1 + i), c) for i, c in enumerate(closes)][::-1], "ticker string, price_date date, close double")
    result = ind.macd(bars, fast=2, slow=4, signal=3)
    assert "Python" not in (plan := result._jdf.queryExecution().executedPlan().toString()) and "Pandas" not in plan
    ema = lambda values, span: [e := values[0]] + [e := e + (v - e) * 2 / (span + 1) for v in values[1:]]
    line = [a - b for a, b in zip(ema(closes, 2), ema(closes, 4))]
    found = result.orderBy("price_date").collect()
    assert [r.macd_line for r in found] == pytest.approx(line) and [r.signal_line for r in found] == pytest.approx(ema(line, 3))
