"""Market indicators per ticker and date over de-duplicated daily bars.

All rolling indicators are window frames partitioned by ticker; a ticker's
series has one row per trading day, so partitions stay small.  A rolling
value is NULL until its window is full.  MACD's exponential averages are
recursive, so they run as a grouped pandas function per ticker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.star import price_bars


def _w() -> Window:
    return Window.partitionBy("ticker").orderBy("price_date")


def _last(n: int) -> Window:
    return _w().rowsBetween(1 - n, 0)


def _full(value: Column, n: int, agg: Column) -> Column:
    """``agg`` over the last ``n`` bars, NULL until ``n`` bars exist."""
    return F.when(F.count("*").over(_last(n)) == n, agg)


def moving_averages(bars: DataFrame) -> DataFrame:
    """20- and 50-bar mean close; ABOVE when the close is strictly greater, else BELOW."""
    out = bars.select(
        "ticker",
        "price_date",
        "close",
        _full(F.col("close"), 20, F.avg("close").over(_last(20))).alias("sma20"),
        _full(F.col("close"), 50, F.avg("close").over(_last(50))).alias("sma50"),
    )
    return out.withColumn("vs_sma20", _position("sma20")).withColumn("vs_sma50", _position("sma50"))


def _position(avg: str) -> Column:
    return F.when(F.col("close") > F.col(avg), "ABOVE").otherwise("BELOW")


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index with simple means of gains and losses over ``n`` changes."""
    change = F.col("close") - F.lag("close").over(_w())
    with_change = bars.select("ticker", "price_date", "close", change.alias("chg"))
    gain = F.when(F.col("chg").isNotNull(), F.greatest(F.col("chg"), F.lit(0.0)))
    loss = F.when(F.col("chg").isNotNull(), F.greatest(-F.col("chg"), F.lit(0.0)))
    frame = _last(n)
    enough = F.count("chg").over(frame) == n
    avg_gain = F.when(enough, F.avg(gain).over(frame))
    avg_loss = F.when(enough, F.avg(loss).over(frame))
    stats = with_change.select("ticker", "price_date", avg_gain.alias("g"), avg_loss.alias("l"))
    loss_nz = F.when(F.col("l") == 0, F.lit(1e-9)).otherwise(F.col("l"))
    value = F.round(100 - 100 / (1 + F.col("g") / loss_nz), 1)
    out = stats.select("ticker", "price_date", value.alias(f"rsi{n}"))
    r = F.col(f"rsi{n}")
    return out.withColumn("signal", F.when(r > 70, "OVERBOUGHT").when(r < 30, "OVERSOLD").when(r.isNotNull(), "NEUTRAL"))


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, signal line and histogram from recursive EMAs seeded at each ticker's first close.

    A ticker's bars, bounded by its trading days, are sorted into one array and folded in order.
    """
    step = lambda value, mean, span: mean + (value - mean) * (2 / (span + 1))

    def fold(done: Column, bar: Column) -> Column:
        last = F.element_at(done, -1)
        quick = F.coalesce(step(bar["close"], last["fast"], fast), bar["close"])
        calm = F.coalesce(step(bar["close"], last["slow"], slow), bar["close"])
        smooth = F.coalesce(step(quick - calm, last["signal"], signal), quick - calm)
        return F.array_append(done, F.struct(bar["price_date"].alias("price_date"), quick.alias("fast"), calm.alias("slow"), smooth.alias("signal")))

    none = "CAST(array(struct(NULL, NULL, NULL, NULL)) AS array<struct<price_date: date, fast: double, slow: double, signal: double>>)"
    ordered = bars.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("price_date", "close"))).alias("bars"))
    rows = ordered.select("ticker", F.inline(F.aggregate("bars", F.expr(none), fold))).where(F.col("price_date").isNotNull())
    out = rows.select("ticker", "price_date", (F.col("fast") - F.col("slow")).alias("macd_line"), F.col("signal").alias("signal_line"))
    return out.withColumn("histogram", F.col("macd_line") - F.col("signal_line")).withColumn(
        "trend", F.when(F.col("macd_line") > F.col("signal_line"), "BULLISH").otherwise("BEARISH")
    )


def support_resistance(bars: DataFrame, n: int = 20) -> DataFrame:
    """Rolling ``n``-bar lowest and highest close."""
    return bars.select(
        "ticker",
        "price_date",
        _full(F.col("close"), n, F.min("close").over(_last(n))).alias("support"),
        _full(F.col("close"), n, F.max("close").over(_last(n))).alias("resistance"),
    )


def volume_signal(bars: DataFrame, n: int = 20) -> DataFrame:
    """Volume against its ``n``-bar mean (today included): HIGH, LOW or NORMAL."""
    frame = _last(n)
    full = (F.count("*").over(frame) == n) & (F.count("volume").over(frame) == n)
    avg = F.when(full, F.avg("volume").over(frame))
    out = bars.select("ticker", "price_date", "volume", avg.alias(f"avg_volume{n}"))
    a, v = F.col(f"avg_volume{n}"), F.col("volume")
    sig = F.when(a.isNull() | v.isNull(), F.lit(None)).when(v > 1.2 * a, "HIGH").when(v < 0.8 * a, "LOW").otherwise("NORMAL")
    return out.withColumn("signal", sig)


def monthly_change(bars: DataFrame, lookback: int = 21) -> DataFrame:
    """Percent change from ``lookback`` bars back, or from the first bar when the series is shorter."""
    first = F.first("close").over(_w().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    base = F.coalesce(F.lag("close", lookback).over(_w()), first)
    out = bars.select("ticker", "price_date", "close", base.alias("base_close"))
    pct = F.when(F.col("base_close") != 0, 100 * (F.col("close") / F.col("base_close") - 1))
    return out.select("ticker", "price_date", "base_close", pct.alias("change_pct"))


def technical_snapshot(prices: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The latest bar per ticker (on or before ``as_of``) with every indicator.

    All frame-based indicators are columns of one select over the same
    ticker partitioning, so they share a single shuffle and sort; only MACD
    (a grouped recursion) is joined in.  Prices are rounded to 2 decimals and
    MACD values to 4.
    """
    bars = price_bars(prices)
    if as_of is not None:
        bars = bars.where(F.col("price_date") <= F.lit(as_of))
    w = _w()
    chg = F.col("close") - F.lag("close").over(w)
    step1 = bars.select("ticker", "price_date", "close", "volume", chg.alias("chg"))
    gain = F.when(F.col("chg").isNotNull(), F.greatest(F.col("chg"), F.lit(0.0)))
    loss = F.when(F.col("chg").isNotNull(), F.greatest(-F.col("chg"), F.lit(0.0)))
    f14, f20, f50 = _last(14), _last(20), _last(50)
    enough14 = F.count("chg").over(f14) == 14
    full20 = F.count("*").over(f20) == 20
    first = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    step2 = step1.select(
        "ticker",
        "price_date",
        "close",
        "volume",
        F.when(full20, F.avg("close").over(f20)).alias("sma20"),
        F.when(F.count("*").over(f50) == 50, F.avg("close").over(f50)).alias("sma50"),
        F.when(enough14, F.avg(gain).over(f14)).alias("_g"),
        F.when(enough14, F.avg(loss).over(f14)).alias("_l"),
        F.when(full20, F.min("close").over(f20)).alias("support"),
        F.when(full20, F.max("close").over(f20)).alias("resistance"),
        F.when(full20 & (F.count("volume").over(f20) == 20), F.avg("volume").over(f20)).alias("avg_volume20"),
        F.coalesce(F.lag("close", 21).over(w), first).alias("base_close"),
        F.row_number().over(w.orderBy(F.col("price_date").desc())).alias("_latest"),
    )
    loss_nz = F.when(F.col("_l") == 0, F.lit(1e-9)).otherwise(F.col("_l"))
    rsi14 = F.round(100 - 100 / (1 + F.col("_g") / loss_nz), 1)
    a, v = F.col("avg_volume20"), F.col("volume")
    latest = step2.where(F.col("_latest") == 1).select(
        "*",
        _position("sma20").alias("vs_sma20"),
        _position("sma50").alias("vs_sma50"),
        rsi14.alias("rsi14"),
        F.when(a.isNull() | v.isNull(), F.lit(None)).when(v > 1.2 * a, "HIGH").when(v < 0.8 * a, "LOW").otherwise("NORMAL").alias("volume_signal"),
        F.when(F.col("base_close") != 0, 100 * (F.col("close") / F.col("base_close") - 1)).alias("change_pct"),
    )
    r = F.col("rsi14")
    latest = latest.withColumn("rsi_signal", F.when(r > 70, "OVERBOUGHT").when(r < 30, "OVERSOLD").when(r.isNotNull(), "NEUTRAL"))
    joined = latest.join(macd(bars), ["ticker", "price_date"], "left")

    def r2(c: str) -> Column:
        return F.round(F.col(c), 2).alias(c)

    def r4(c: str) -> Column:
        return F.round(F.col(c), 4).alias(c)

    return joined.select(
        "ticker",
        "price_date",
        r2("close"),
        r2("sma20"),
        r2("sma50"),
        "vs_sma20",
        "vs_sma50",
        "rsi14",
        "rsi_signal",
        r4("macd_line"),
        r4("signal_line"),
        r4("histogram"),
        "trend",
        r2("support"),
        r2("resistance"),
        "volume",
        "avg_volume20",
        "volume_signal",
        F.round("change_pct", 2).alias("change_pct"),
    )
