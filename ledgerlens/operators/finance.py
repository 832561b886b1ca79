"""Finance measures over trades and daily bars: cost basis, settlement,
reconciliation, mark-to-market, drawdown, risk, bars and currency/corporate actions.

Per-ticker series are bounded by the number of trading days, so windows
partitioned by ticker stay small however many trades there are; trades are
aggregated per (account, ticker, day) before any window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.asof import asof_fill
from ledgerlens.operators.star import latest_close, norm_ticker, price_bars, trades_once


def _side() -> Column:
    return F.upper(F.trim(F.col("side")))


def cost_basis_pnl(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Average buy price, realized, unrealized and net P&L and return per account and ticker.

    One average cost over all buys; sells realize against it.  Sides other
    than BUY and SELL are ignored; any NULL operand makes a result NULL.
    """
    t = trades_once(trades, ["account_id", "ticker", "side", "quantity", "notional", "commission"])
    t = t.withColumn("ticker", norm_ticker()).withColumn("_side", _side()).where(F.col("_side").isin("BUY", "SELL"))
    buy, sell = F.col("_side") == "BUY", F.col("_side") == "SELL"
    agg = t.groupBy("account_id", "ticker").agg(
        F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0)).alias("sold"),
        F.sum(F.when(buy, F.col("notional"))).cast("double").alias("buy_notional"),
        F.coalesce(F.sum(F.when(sell, F.col("notional"))), F.lit(0)).cast("double").alias("sell_notional"),
        F.sum(F.coalesce(F.col("commission"), F.lit(0))).cast("double").alias("commission"),
    )
    avg_buy = F.when(F.col("bought") != 0, F.col("buy_notional") / F.col("bought"))
    out = agg.join(latest_close(prices), "ticker", "left").withColumn("avg_buy_price", avg_buy)
    realized = F.col("sell_notional") - F.col("avg_buy_price") * F.col("sold")
    position = F.col("bought") - F.col("sold")
    unrealized = (F.col("latest_close") - F.col("avg_buy_price")) * position
    net = realized + unrealized - F.col("commission")
    return out.select(
        "account_id",
        "ticker",
        "bought",
        "sold",
        "avg_buy_price",
        realized.alias("realized"),
        position.alias("position"),
        "latest_close",
        unrealized.alias("unrealized"),
        "commission",
        net.alias("net_pnl"),
        F.try_divide(100 * net, F.col("buy_notional")).alias("return_pct"),
    )


def add_business_days(d: Column, n: int) -> Column:
    """``d`` plus ``n`` business days, skipping Saturdays and Sundays (no holidays).

    A weekend date counts from the Friday before it.
    """
    dow = (F.dayofweek(d) + 5) % 7  # Monday 0 ... Sunday 6
    base = F.date_sub(d, F.greatest(dow - 4, F.lit(0)))
    bdow = F.least(dow, F.lit(4))
    return F.date_add(base, (F.lit(n) + 2 * F.floor((bdow + n) / 5)).cast("int"))


def settlement_netting(trades: DataFrame, days: int = 2) -> DataFrame:
    """Settlement date T+``days`` per trade and net cash per account and settlement date."""
    t = trades_once(trades, ["account_id", "side", "notional", "commission", "trade_date"])
    t = t.withColumn("_side", _side()).where(F.col("_side").isin("BUY", "SELL"))
    cash = (
        F.when(F.col("_side") == "SELL", F.col("notional")).otherwise(-F.col("notional"))
        - F.coalesce(F.col("commission"), F.lit(0))
    )
    return t.groupBy("account_id", add_business_days(F.col("trade_date"), days).alias("settle_date")).agg(
        F.count("*").alias("trades"), F.sum(cash).cast("decimal(28,2)").alias("net_cash")
    )


def reconcile(ours: DataFrame, theirs: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Breaks between two sources: missing on either side, or values that differ (NULL-safe)."""
    o = ours.select(*keys, F.col(value).alias("ours_value"), F.lit(True).alias("_o"))
    t = theirs.select(*keys, F.col(value).alias("theirs_value"), F.lit(True).alias("_t"))
    j = o.join(t, keys, "full")
    kind = (
        F.when(F.col("_t").isNull(), "missing_theirs")
        .when(F.col("_o").isNull(), "missing_ours")
        .when(~F.col("ours_value").eqNullSafe(F.col("theirs_value")), "value")
    )
    return j.withColumn("break_type", kind).where(F.col("break_type").isNotNull()).select(
        *keys, "break_type", "ours_value", "theirs_value"
    )


def feed_reconcile(prices: DataFrame, ours: str = "feed_a", theirs: str = "feed_b") -> DataFrame:
    """Bars missing from one feed or with a different close (latest delivery per feed and key)."""
    from ledgerlens.operators.dedup import latest_per_key

    rows = prices.withColumn("ticker", norm_ticker())

    def side(src: str) -> DataFrame:
        return latest_per_key(rows.where(F.col("source") == src), ["ticker", "price_date"], [F.col("ingested_at").desc()])

    out = reconcile(side(ours), side(theirs), ["ticker", "price_date"], "close")
    return out.select(
        "ticker", "price_date", "break_type", F.col("ours_value").alias("ours_close"), F.col("theirs_value").alias("theirs_close")
    )


def _date_array(dates: DataFrame, col: str) -> Column:
    """All distinct values of a date column as one sorted array (a scalar subquery).

    Bounded by the number of calendar days in the data, not by row counts.
    """
    return dates.agg(F.array_sort(F.collect_set(col)).alias("d")).scalar()


def holding_periods(trades: DataFrame) -> DataFrame:
    """Positions per account and ticker with the dates ``[since, until)`` for which they hold; closed ones have none.

    BUY adds and SELL subtracts quantity; other sides are ignored.  The last period has no end.
    """
    signed = F.when(F.col("_side") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    changes = trades.where(F.col("_side").isin("BUY", "SELL")).groupBy("account_id", "ticker", "trade_date").agg(F.sum(signed).alias("change"))
    in_order = Window.partitionBy("account_id", "ticker").orderBy("trade_date")
    return changes.select(
        "account_id", "ticker", F.sum("change").over(in_order).alias("position"),
        F.col("trade_date").alias("since"), F.lead("trade_date").over(in_order).alias("until"),
    ).where(F.col("position") != 0)


def mark_to_market(trades: DataFrame, prices: DataFrame, end: dt.date = dt.date(2025, 4, 30)) -> DataFrame:
    """Daily market value of each account's positions at the latest close on or before each date.

    Valuation dates are the distinct price dates from the account's first trade (any side) through ``end``.  A
    holding period meets its ticker's closes as one array, so trades and prices are joined once per period and
    not per day; an account with nothing priced yet is worth 0.
    """
    t = trades_once(trades, ["account_id", "ticker", "side", "quantity", "trade_date"])
    t = t.withColumn("ticker", norm_ticker()).withColumn("_side", _side())
    all_dates = _date_array(prices.where(F.col("price_date") <= F.lit(end)), "price_date")

    # Close carried forward per ticker over all valuation dates, and then all of them on one row.
    bars = price_bars(prices).select("ticker", F.col("price_date").alias("d"), "close")
    days = bars.select("ticker").distinct().select("ticker", F.explode(all_dates).alias("d")).join(bars, ["ticker", "d"], "left")
    carry = Window.partitionBy("ticker").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    asof = days.select("ticker", "d", F.last("close", ignorenulls=True).over(carry).alias("close")).where(F.col("close").isNotNull())
    closes = asof.groupBy("ticker").agg(F.collect_list(F.struct("d", "close")).alias("closes"))

    held = F.filter("closes", lambda c: (c["d"] >= F.col("since")) & (F.col("until").isNull() | (c["d"] < F.col("until"))))
    valued = (
        holding_periods(t).join(closes, "ticker").select("account_id", "position", F.explode(held).alias("c"))
        .select("account_id", F.col("c.d").alias("value_date"), (F.col("position") * F.col("c.close")).alias("value"))
    )
    first_trade = t.groupBy("account_id").agg(F.min("trade_date").alias("first"))
    every_date = first_trade.select("account_id", "first", F.explode(all_dates).alias("value_date"), F.lit(0.0).alias("value")).where("value_date >= first").drop("first")
    return every_date.unionByName(valued).groupBy("account_id", "value_date").agg(F.sum("value").alias("market_value"))


def unit_value(market_values: DataFrame, accounts: DataFrame, issue_price: int = 100) -> DataFrame:
    """Daily value per unit of each account that issued units for its opening balance at ``issue_price`` apiece.

    NULL for an account without units; accounts that ``accounts`` lacks are left out.
    """
    units = accounts.select("account_id", (F.col("opening_balance") / issue_price).cast("decimal(18,4)").alias("units")).distinct()
    return market_values.join(units, "account_id").select(
        "account_id", "value_date", "market_value", "units",
        F.when(F.col("units") != 0, F.col("market_value") / F.col("units").cast("double")).alias("unit_value"),
    )


def price_drawdown(prices: DataFrame) -> DataFrame:
    """Fall of each close from its running peak, and the largest fall so far."""
    bars = price_bars(prices)
    upto = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    with_peak = bars.select("ticker", "price_date", "close", F.max("close").over(upto).alias("peak"))
    dd = 1 - F.try_divide(F.col("close"), F.col("peak"))
    return with_peak.withColumn("drawdown", dd).withColumn("max_drawdown", F.max("drawdown").over(upto))


def daily_returns(prices: DataFrame) -> DataFrame:
    bars = price_bars(prices)
    w = Window.partitionBy("ticker").orderBy("price_date")
    r = F.try_divide(F.col("close"), F.lag("close").over(w)) - 1
    return bars.select("ticker", "price_date", r.alias("r")).where(F.col("r").isNotNull())


def risk_metrics(prices: DataFrame) -> DataFrame:
    """Per ticker: volatility, historical 95% VaR, beta and alpha against the
    equal-weight market return of each date, and a daily Sharpe ratio."""
    r = daily_returns(prices)
    market = r.groupBy("price_date").agg(F.avg("r").alias("m"))
    j = r.join(market, "price_date")
    agg = j.groupBy("ticker").agg(
        F.count("r").alias("returns"),
        F.stddev_samp("r").alias("volatility"),
        (-F.percentile(F.col("r"), 0.05)).alias("var95"),
        F.covar_samp("r", "m").alias("_cov"),
        F.var_samp("m").alias("_varm"),
        F.avg("r").alias("_mr"),
        F.avg("m").alias("_mm"),
    ).where(F.col("returns") >= 2)
    beta = F.try_divide(F.col("_cov"), F.col("_varm"))
    return agg.select(
        "ticker",
        "returns",
        "volatility",
        "var95",
        beta.alias("beta"),
        (F.col("_mr") - beta * F.col("_mm")).alias("alpha"),
        F.try_divide(F.col("_mr"), F.col("volatility")).alias("sharpe"),
    )


def ohlcv_bars(prices: DataFrame, grain: str = "week") -> DataFrame:
    """Open, high, low, close and volume per ticker and week (Monday start) or month."""
    bars = price_bars(prices)
    start = F.trunc("price_date", grain)
    return bars.groupBy("ticker", start.alias(f"{grain}_start")).agg(
        F.min_by("open", "price_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "price_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("bars"),
    )


def monthly_ticker_rollup(trades: DataFrame, n: int = 100, accuracy: int = 10000) -> DataFrame:
    """Per ticker and month: trades, notional, mean and approximate p95 trade size; top ``n``."""
    t = trades_once(trades, ["ticker", "trade_date", "notional"]).withColumn("ticker", norm_ticker())
    return (
        t.groupBy("ticker", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("trades"),
            F.sum("notional").cast("decimal(28,2)").alias("notional"),
            F.avg("notional").cast("double").alias("avg_notional"),
            F.percentile_approx(F.col("notional").cast("double"), 0.95, accuracy).alias("p95_notional"),
        )
        .orderBy(F.col("notional").desc(), "ticker", "month")
        .limit(n)
    )


def to_base_currency(positions: DataFrame, rates: DataFrame, amount: str = "amount") -> DataFrame:
    """Convert each position's ``amount`` in ``currency`` to the base currency at the
    latest ``rate`` on or before its ``as_of`` date (rates: currency, rate_date, rate)."""
    from ledgerlens.functions.common import fx_to_usd

    filled = asof_fill(positions, rates, ["currency"], "as_of", "rate_date", "rate")
    return filled.withColumn("base_amount", fx_to_usd(F.col(amount).cast("double"), F.col("rate")))


def apply_corporate_actions(holdings: DataFrame, actions: DataFrame) -> DataFrame:
    """Adjust holdings for splits and cash dividends by ex-date.

    holdings: account_id, ticker, as_of, quantity, cost_price.  actions:
    ticker, ex_date, kind ('split' with ``ratio``, 'dividend' with
    ``amount`` per share).  A split multiplies the quantity and divides the
    price of holdings held before the ex-date (value preserved); a dividend
    pays ``amount * quantity`` on shares held before the ex-date.
    """
    h, a = holdings.alias("h"), actions.alias("a")
    applies = (F.col("h.ticker") == F.col("a.ticker")) & (F.col("h.as_of") < F.col("a.ex_date"))
    j = h.join(a, applies, "left").select("h.*", "a.kind", "a.ratio", "a.amount")
    per = j.groupBy("account_id", "ticker", "as_of", "quantity", "cost_price").agg(
        F.coalesce(F.product(F.when(F.col("kind") == "split", F.col("ratio"))), F.lit(1.0)).alias("split_factor"),
        F.coalesce(F.sum(F.when(F.col("kind") == "dividend", F.col("amount"))), F.lit(0.0)).alias("dividend_per_share"),
    )
    return per.select(
        "account_id",
        "ticker",
        "as_of",
        (F.col("quantity") * F.col("split_factor")).alias("adjusted_quantity"),
        (F.col("cost_price") / F.col("split_factor")).alias("adjusted_price"),
        (F.col("dividend_per_share") * F.col("quantity")).alias("dividends"),
    )


def market_cap_label(v: Column) -> Column:
    """Market capitalisation as $T, $B or $M with 2 decimals; 'N/A' when unknown or 0."""
    return (
        F.when(v.isNull() | (v == 0), F.lit("N/A"))
        .when(v >= 1e12, F.format_string("$%.2fT", v / 1e12))
        .when(v >= 1e9, F.format_string("$%.2fB", v / 1e9))
        .when(v >= 1e6, F.format_string("$%.2fM", v / 1e6))
        .otherwise(F.concat(F.lit("$"), F.format_number(v, 0)))
    )


def quote_snapshot(prices: DataFrame, securities: DataFrame, shares: DataFrame | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Per-ticker quote card from daily bars.

    Price falls back from the latest close to that bar's open to 0; the day
    change divides by ``max(previous close, 1)``; the 52-week range covers
    the 365 days up to the latest bar.  Name and sector come from the
    security dimension; market cap needs shares outstanding (``shares``:
    ticker, shares_outstanding) and is 'N/A' without them.
    """
    rows = prices.withColumn("ticker", norm_ticker())
    if as_of is not None:
        rows = rows.where(F.col("price_date") <= F.lit(as_of))
    w = Window.partitionBy("ticker").orderBy(F.col("price_date").desc(), F.col("ingested_at").desc())
    ranked = rows.withColumn("_r", F.row_number().over(w))
    latest = ranked.where(F.col("_r") == 1).select("ticker", F.col("price_date").alias("last_date"), "open", "close", "volume")
    prev = (
        ranked.where(F.col("close").isNotNull())
        .join(latest.select("ticker", "last_date"), "ticker")
        .where(F.col("price_date") < F.col("last_date"))
        .groupBy("ticker")
        .agg(F.max_by("close", F.struct("price_date", "ingested_at")).alias("previous_close"))
    )
    year = (
        rows.join(latest.select("ticker", "last_date"), "ticker")
        .where(F.col("price_date") > F.date_sub("last_date", 365))
        .groupBy("ticker")
        .agg(F.max("high").alias("high_52w"), F.min("low").alias("low_52w"))
    )
    price = F.coalesce(F.col("close"), F.col("open"), F.lit(0.0))
    prev_c = F.coalesce(F.col("previous_close"), price)
    card = latest.join(prev, "ticker", "left").join(year, "ticker", "left").join(
        securities.select("ticker", "security_name", "sector"), "ticker", "left"
    )
    if shares is not None:
        card = card.join(shares.select(norm_ticker().alias("ticker"), "shares_outstanding"), "ticker", "left")
    else:
        card = card.withColumn("shares_outstanding", F.lit(None).cast("double"))
    return card.select(
        "ticker",
        F.coalesce("security_name", "ticker").alias("company_name"),
        F.round(price, 2).alias("current_price"),
        F.round(F.coalesce(F.col("previous_close"), F.lit(0.0)), 2).alias("previous_close"),
        F.round((price - prev_c) / F.greatest(prev_c, F.lit(1.0)) * 100, 2).alias("day_change_pct"),
        "high_52w",
        "low_52w",
        market_cap_label(price * F.col("shares_outstanding")).alias("market_cap"),
        F.coalesce("sector", F.lit("Unknown")).alias("sector"),
        F.lit("").alias("description"),
        "last_date",
    )


def recent_news(news: DataFrame, n: int = 6) -> DataFrame:
    """The first ``n`` news items per ticker by position, then without empty titles.

    The cut comes before the title filter, so a ticker with empty titles among
    its first items shows fewer than ``n``.
    """
    first = news.withColumn("_r", F.row_number().over(Window.partitionBy(norm_ticker()).orderBy("position")))
    return (
        first.where(F.col("_r") <= n)
        .where(F.coalesce(F.length(F.trim("title")), F.lit(0)) > 0)
        .select(norm_ticker().alias("ticker"), "position", "title", F.coalesce("publisher", F.lit("")).alias("publisher"))
    )
