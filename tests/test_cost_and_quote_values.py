"""Storage per day, the cost summary and quote cards, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions.common import GIB
from ledgerlens.operators import finance as fin
from ledgerlens.sources.tables import SCHEMAS

T, D = dt.datetime, dt.date


def _table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def _stored(created, deleted=None, active=None, travel=None, failsafe=None) -> dict:
    size = lambda gb: None if gb is None else int(gb * GIB)
    return {"created": created, "deleted": deleted, "active_bytes": size(active), "time_travel_bytes": size(travel), "failsafe_bytes": size(failsafe)}


def test_quote_card(spark):
    def bar(ticker, day, low, high, close, opened=20.0, seen=1):
        return {"ticker": ticker, "price_date": day, "open": opened, "close": close, "low": low, "high": high, "volume": 5, "ingested_at": T(2025, 5, seen)}

    prices = _table(spark, "daily_prices", [
        bar("AAA", D(2024, 4, 30), 1.0, 99.0, 50.0),  # 365 days before the latest bar
        bar("AAA", D(2025, 4, 28), 8.0, 30.0, 10.0),
        bar("aaa", D(2025, 4, 29), 9.0, 12.0, None),
        bar("AAA", D(2025, 4, 30), 11.0, 13.0, 11.0),
        bar("AAA", D(2025, 4, 30), 11.0, 13.0, 12.5, seen=2),  # a later delivery of the same bar
        bar("BBB", D(2025, 4, 30), 19.0, 21.0, None),
    ])
    names = spark.createDataFrame([("AAA", "Triple A", "Letters")], "ticker string, security_name string, sector string")
    got = {r.ticker: r for r in fin.quote_snapshot(prices, names).collect()}
    a, b = got["AAA"], got["BBB"]
    assert (a.company_name, a.sector, a.current_price, a.previous_close, a.day_change_pct) == ("Triple A", "Letters", 12.5, 10.0, pytest.approx(25.0))
    assert (a.low_52w, a.high_52w, a.market_cap) == (8.0, 30.0, "N/A")
    assert (b.company_name, b.sector, b.current_price, b.previous_close, b.day_change_pct) == ("BBB", "Unknown", 20.0, 0.0, 0.0)
