"""Brokerage star schema: dimensions, facts and the portfolio P&L mart.

Dimensions are merged insert-only, so surrogate keys survive reloads; facts
are rebuilt by joining raw rows to the dimensions.  Tickers are compared
upper-cased and trimmed everywhere, so mixed-case feeds land on one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import latest_per_key
from ledgerlens.operators.integrity import assign_surrogate_keys, merge_insert_only

# Known securities: ticker, company name, sector.  Tickers not listed fall
# back to the ticker as name and 'Unknown' as sector.
SECURITY_LOOKUP = [
    ("AAPL", "Apple Inc.", "Technology"),
    ("MSFT", "Microsoft Corp.", "Technology"),
    ("NVDA", "NVIDIA Corp.", "Technology"),
    ("AMZN", "Amazon.com Inc.", "Consumer Discretionary"),
    ("GOOGL", "Alphabet Inc.", "Communication Services"),
    ("META", "Meta Platforms Inc.", "Communication Services"),
    ("TSLA", "Tesla Inc.", "Consumer Discretionary"),
    ("JPM", "JPMorgan Chase & Co.", "Financials"),
    ("XOM", "Exxon Mobil Corp.", "Energy"),
    ("JNJ", "Johnson & Johnson", "Healthcare"),
]


def norm_ticker(col: str | Column = "ticker") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def trades_once(trades: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows equal in ``trade_id`` are copies: keep one.

    Copies are identical rows, so this is a ``distinct`` over ``trade_id`` and
    the columns a job reads (all columns by default): a hash aggregate with
    map-side partial aggregation on a pruned scan.
    """
    if cols is None:
        return trades.distinct()
    return trades.select("trade_id", *[c for c in cols if c != "trade_id"]).distinct()


def price_bars(prices: DataFrame) -> DataFrame:
    """One bar per normalized ticker and date: the non-NULL close with the latest ``ingested_at``."""
    rows = prices.where(F.col("close").isNotNull()).withColumn("ticker", norm_ticker())
    return latest_per_key(rows, ["ticker", "price_date"], [F.col("ingested_at").desc()])


def latest_close(prices: DataFrame) -> DataFrame:
    """Per ticker: the non-NULL close of its latest date (latest delivery that day).

    Partial ``max_by`` per ticker: each task keeps one candidate per ticker.
    """
    rows = prices.where(F.col("close").isNotNull()).select(norm_ticker().alias("ticker"), "price_date", "ingested_at", "close")
    return rows.groupBy("ticker").agg(
        F.max_by(F.col("close"), F.struct("price_date", "ingested_at")).alias("latest_close")
    )


# -------------------------------------------------------------- dimensions
def date_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes of a column ``full_date``; day of week has Sunday 0."""
    d = F.col("full_date")
    dow = F.dayofweek(d) - 1
    return dates.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.between(1, 5).alias("is_weekday"),
    )


def dim_date(prices: DataFrame, trades: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Date dimension of the dates observed in prices and trades; insert-only."""
    dates = (
        prices.select(F.col("price_date").alias("full_date"))
        .unionByName(trades.select(F.col("trade_date").alias("full_date")))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    rows = date_rows(dates)
    return rows if existing is None else merge_insert_only(existing, rows, ["date_key"])


def security_lookup(spark) -> DataFrame:
    return spark.createDataFrame(SECURITY_LOOKUP, "ticker string, security_name string, sector string")


def dim_security(prices: DataFrame, lookup: DataFrame | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Distinct normalized tickers with name and sector from ``lookup`` (defaults otherwise)."""
    tickers = prices.select(norm_ticker().alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    lookup = lookup if lookup is not None else security_lookup(prices.sparkSession)
    keys = assign_surrogate_keys(existing, tickers, "ticker", "security_key")
    named = keys.join(lookup, "ticker", "left").select(
        "security_key",
        "ticker",
        F.coalesce("security_name", "ticker").alias("security_name"),
        F.coalesce("sector", F.lit("Unknown")).alias("sector"),
    )
    if existing is None:
        return named
    return merge_insert_only(existing, named, ["ticker"])


def user_keys(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert-only user dimension keys: ``user_id`` to ``user_key``."""
    return assign_surrogate_keys(existing, users, "user_id", "user_key")


def dim_account(
    accounts: DataFrame, users: DataFrame, existing: DataFrame | None = None, ukeys: DataFrame | None = None
) -> DataFrame:
    """Accounts with a resolved user key; accounts without a known user are dropped.

    ``ukeys`` (user_id, user_key) is the stored user dimension when loading a
    star schema; by default user keys are numbered from ``users``.
    """
    ukeys = ukeys if ukeys is not None else user_keys(users)
    kept = accounts.distinct().join(ukeys, "user_id", "inner")
    akeys = assign_surrogate_keys(existing.select("account_id", "account_key") if existing is not None else None, kept, "account_id", "account_key")
    rows = kept.join(akeys, "account_id", "inner").select(
        "account_key", "account_id", "user_key", "account_type", "opening_balance", "opened_date"
    )
    return rows if existing is None else merge_insert_only(existing, rows, ["account_id"])


# ------------------------------------------------------------------- facts
def fct_daily_prices(prices: DataFrame) -> DataFrame:
    """Daily bars with previous close, daily return and return since the first close."""
    w = Window.partitionBy("ticker").orderBy("price_date")
    first = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("close").over(w)
    bars = price_bars(prices)
    return bars.select(
        "ticker",
        "price_date",
        "close",
        "volume",
        prev.alias("prev_close"),
        (F.try_divide(F.col("close"), F.when(prev != 0, prev)) - 1).alias("daily_return"),
        (F.try_divide(F.col("close"), F.when(first != 0, first)) - 1).alias("cum_return"),
    )


def signed(side: Column, value: Column, buy_sign: int = 1) -> Column:
    """``+value`` for side exactly 'BUY' (times ``buy_sign``), the reverse for any other side or NULL."""
    is_buy = F.coalesce(side == "BUY", F.lit(False))
    return F.when(is_buy, value * buy_sign).otherwise(-value * buy_sign)


def fct_trades(trades: DataFrame, dates: DataFrame, securities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Trades with date, security and account keys and signed quantity and cash."""
    t = trades_once(
        trades, ["account_id", "ticker", "side", "quantity", "price", "notional", "commission", "trade_date"]
    ).withColumn("_ticker", norm_ticker())
    joined = (
        t.join(dates.select(F.col("full_date").alias("trade_date"), "date_key"), "trade_date", "inner")
        .join(securities.select(F.col("ticker").alias("_ticker"), "security_key"), "_ticker", "inner")
        .join(accounts.select("account_id", "account_key"), "account_id", "inner")
    )
    return joined.select(
        "trade_id",
        "date_key",
        "security_key",
        "account_key",
        "side",
        "quantity",
        "price",
        signed(F.col("side"), F.col("quantity")).alias("signed_quantity"),
        signed(F.col("side"), F.col("notional"), -1).cast("decimal(18,2)").alias("signed_notional"),
        "commission",
    )


# -------------------------------------------------------------------- mart
def valid_trades(trades: DataFrame, prices: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Trades (each id once) whose ticker is priced and whose account has a known user."""
    tickers = prices.select(norm_ticker().alias("ticker")).distinct()
    known_users = users.select("user_id").distinct()
    good_accounts = accounts.where(F.col("user_id").isNotNull()).join(known_users, "user_id", "left_semi").select("account_id").distinct()
    t = trades_once(trades, ["account_id", "ticker", "side", "quantity", "notional", "commission"]).withColumn(
        "ticker", norm_ticker()
    )
    return t.join(tickers, "ticker", "left_semi").join(good_accounts, "account_id", "left_semi")


def _positions(trades: DataFrame, keys: list[str], quantity: Column, cash: Column) -> DataFrame:
    """Net quantity and cash, commission and trades of each open position."""
    return trades.groupBy(*keys).agg(
        F.sum(quantity).alias("net_quantity"),
        F.sum(cash).cast("decimal(28,2)").alias("net_cash"),
        F.sum("commission").cast("decimal(28,2)").alias("total_commission"),
        F.count("*").alias("trade_count"),
    ).where(F.col("net_quantity") != 0)


def _valued(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions per account and ticker with latest close, market value and P&L."""
    mv = F.col("net_quantity") * F.col("latest_close")
    return positions.join(latest_close(prices), "ticker", "left").select(
        "account_id",
        "ticker",
        "net_quantity",
        "net_cash",
        "total_commission",
        "trade_count",
        "latest_close",
        mv.alias("market_value"),
        (F.col("net_cash").cast("double") + mv).alias("pnl"),
    )


def portfolio_pnl(trades: DataFrame, prices: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Per account and security: net quantity and cash, commission, trades, latest close, value and P&L.

    Positions are aggregated before the join to the latest close, so the
    join sees one row per (account, ticker) on one side and per ticker on
    the other.
    """
    t = valid_trades(trades, prices, accounts, users)
    quantity, cash = signed(F.col("side"), F.col("quantity")), signed(F.col("side"), F.col("notional"), -1)
    return _valued(_positions(t, ["account_id", "ticker"], quantity, cash), prices)


def portfolio_mart(fct_trades: DataFrame, securities: DataFrame, accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """:func:`portfolio_pnl` from the loaded star: the fact table is summed by its keys, then named."""
    positions = _positions(fct_trades, ["account_key", "security_key"], F.col("signed_quantity"), F.col("signed_notional"))
    named = positions.join(accounts.select("account_key", "account_id"), "account_key").join(
        securities.select("security_key", "ticker"), "security_key"
    )
    return _valued(named, prices)


def sector_exposure(pnl: DataFrame, securities: DataFrame) -> DataFrame:
    """Positions, market value and P&L per sector."""
    return (
        pnl.join(securities.select("ticker", "sector"), "ticker", "inner")
        .groupBy("sector")
        .agg(F.count("*").alias("positions"), F.sum("market_value").alias("market_value"), F.sum("pnl").alias("pnl"))
    )


def monthly_volume(trades: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Traded notional per user segment (from each user's earliest export), year and month."""
    first_export = latest_per_key(users, ["user_id"], [F.col("exported_at").asc()]).select("user_id", "segment")
    t = trades_once(trades, ["account_id", "trade_date", "notional"]).join(
        accounts.distinct().select("account_id", "user_id"), "account_id", "inner"
    )
    t = t.join(first_export, "user_id", "inner")
    return t.groupBy("segment", F.year("trade_date").alias("year"), F.month("trade_date").alias("month")).agg(
        F.count("*").alias("trades"), F.sum("notional").cast("decimal(28,2)").alias("notional")
    )
