"""Market indicator jobs over all tickers and dates of the daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import indicators as ind
from ledgerlens.operators.star import price_bars
from ledgerlens.sources.tables import Tables


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return price_bars(Tables(spark, root).daily_prices)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar moving averages with price position."""
    return ind.moving_averages(_bars(spark, root))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-bar RSI with overbought and oversold signals."""
    return ind.rsi(_bars(spark, root))


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram."""
    return ind.macd(_bars(spark, root))


def support_resistance(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 20-bar lowest and highest close."""
    return ind.support_resistance(_bars(spark, root))


def volume_signal(spark: SparkSession, root: str) -> DataFrame:
    """Volume against its 20-bar mean."""
    return ind.volume_signal(_bars(spark, root))


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change over 21 bars."""
    return ind.monthly_change(_bars(spark, root))


def technical_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest indicator row per ticker."""
    return ind.technical_snapshot(Tables(spark, root).daily_prices)
