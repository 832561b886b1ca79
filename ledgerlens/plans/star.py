"""Brokerage star schema, portfolio mart and finance-measure jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import finance as fin
from ledgerlens.operators import star as st
from ledgerlens.session import run_dir
from ledgerlens.sources.sinks import read_latest, write_version
from ledgerlens.sources.tables import Tables


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of the dates observed in prices and trades."""
    t = Tables(spark, root)
    return st.dim_date(t.daily_prices, t.trades)


def dim_security(spark: SparkSession, root: str) -> DataFrame:
    """Security dimension of distinct upper-cased tickers."""
    return st.dim_security(Tables(spark, root).daily_prices)


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension with resolved user keys."""
    t = Tables(spark, root)
    return st.dim_account(t.brokerage_accounts, t.brokerage_users)


def fct_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact with previous close and returns."""
    return st.fct_daily_prices(Tables(spark, root).daily_prices)


def fct_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade fact with date, security and account keys."""
    t = Tables(spark, root)
    return st.fct_trades(
        t.trades,
        st.dim_date(t.daily_prices, t.trades),
        st.dim_security(t.daily_prices),
        st.dim_account(t.brokerage_accounts, t.brokerage_users),
    )


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Traded notional per user segment, year and month."""
    t = Tables(spark, root)
    return st.monthly_volume(t.trades, t.brokerage_accounts, t.brokerage_users)


def load_star(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Load the star schema into ``target`` and return the stored tables.

    Dimensions merge insert-only against their latest stored version, so a
    reload keeps every surrogate key and adds no row for a known business
    key; each load writes a new version and never rewrites an old one.
    Facts are rebuilt with the stored dimensions' keys, and the portfolio mart from the stored trades.
    """
    t = Tables(spark, root)
    prices, trades = t.daily_prices, t.trades
    dims: dict[str, DataFrame] = {}
    for name, build in [
        ("dim_date", lambda ex: st.dim_date(prices, trades, ex)),
        ("dim_security", lambda ex: st.dim_security(prices, existing=ex)),
        ("dim_user", lambda ex: st.user_keys(t.brokerage_users, ex)),
        ("dim_account", lambda ex: st.dim_account(t.brokerage_accounts, t.brokerage_users, ex, dims["dim_user"])),
    ]:
        base = f"{target}/{name}"
        existing = read_latest(spark, base)
        dims[name] = spark.read.parquet(write_version(build(existing), base))
    stored = lambda name, df: spark.read.parquet(write_version(df, f"{target}/{name}"))
    fct_trades = stored("fct_trades", st.fct_trades(trades, dims["dim_date"], dims["dim_security"], dims["dim_account"]))
    return {
        **dims,
        "fct_daily_prices": stored("fct_daily_prices", st.fct_daily_prices(prices)),
        "fct_trades": fct_trades,
        "portfolio_pnl": stored("portfolio_pnl", st.portfolio_mart(fct_trades, dims["dim_security"], dims["dim_account"], prices)),
    }


def brokerage_star_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the star schema and return the stored portfolio P&L mart."""
    return load_star(spark, root, target or run_dir(spark, "brokerage_star"))["portfolio_pnl"]


def sector_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Market value and P&L per sector from the portfolio mart."""
    t = Tables(spark, root)
    pnl = st.portfolio_pnl(t.trades, t.daily_prices, t.brokerage_accounts, t.brokerage_users)
    return st.sector_exposure(pnl, st.dim_security(t.daily_prices))


def cost_basis_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Average cost, realized, unrealized and net P&L per account and ticker."""
    t = Tables(spark, root)
    return fin.cost_basis_pnl(t.trades, t.daily_prices)


def settlement_netting(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    """T+2 settlement dates and net cash per account and date."""
    return fin.settlement_netting(Tables(spark, root).trades, days)


def feed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Breaks between the two price feeds."""
    return fin.feed_reconcile(Tables(spark, root).daily_prices)


def mark_to_market(spark: SparkSession, root: str, end: dt.date = dt.date(2025, 4, 30)) -> DataFrame:
    """Daily market value of each account's positions."""
    t = Tables(spark, root)
    return fin.mark_to_market(t.trades, t.daily_prices, end)


def unit_value(spark: SparkSession, root: str, end: dt.date = dt.date(2025, 4, 30)) -> DataFrame:
    """Daily net asset value per unit of each account."""
    return fin.unit_value(mark_to_market(spark, root, end), Tables(spark, root).brokerage_accounts)


def price_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Drawdown from the running peak per ticker and date."""
    return fin.price_drawdown(Tables(spark, root).daily_prices)


def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, VaR, beta, alpha and Sharpe per ticker."""
    return fin.risk_metrics(Tables(spark, root).daily_prices)


def weekly_ohlcv_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly OHLCV bars per ticker."""
    return fin.ohlcv_bars(Tables(spark, root).daily_prices, "week")


def monthly_ticker_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month trade statistics; top 100 by notional."""
    return fin.monthly_ticker_rollup(Tables(spark, root).trades)


def quote_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker quote card from the daily bars."""
    t = Tables(spark, root)
    return fin.quote_snapshot(t.daily_prices, st.dim_security(t.daily_prices))


def recent_news(spark: SparkSession, root: str) -> DataFrame:
    """The newest headlines of each ticker."""
    return fin.recent_news(Tables(spark, root).news.distinct())
