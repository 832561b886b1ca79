"""Scalar helpers: analysis windows, size-to-credit rates, rounding, text rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1024.0**3
MIB = 1024.0**2

# Compute pool sizes in order; each size bills twice the credits per hour of
# the one before, starting at 1 credit per hour for X-Small.
POOL_SIZES = ["X-Small", "Small", "Medium", "Large", "X-Large", "2X-Large", "3X-Large", "4X-Large"]


def size_rate(size: Column, default: float = 1.0) -> Column:
    """Credits per hour for a pool size; unknown or NULL sizes get ``default``."""
    pairs = chain.from_iterable((F.lit(s), F.lit(float(2**i))) for i, s in enumerate(POOL_SIZES))
    return F.coalesce(F.try_element_at(F.create_map(*pairs), size), F.lit(float(default)))


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``), returned as double."""
    return F.round(col, scale).cast("double")


def to_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def to_ts(value: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class AnalysisWindow:
    """An inclusive date range compared with the same number of days before it.

    ``end_excl`` is the exclusive upper bound; ``fetch_start`` reaches back far
    enough to give a 28-day rolling baseline at ``start``; ``mid`` splits the
    window into an early and a late half.
    """

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date = "2025-04-01", end: str | dt.date = "2025-04-30") -> "AnalysisWindow":
        return cls(to_date(start), to_date(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def end_excl(self) -> dt.date:
        return self.end + dt.timedelta(days=1)

    @property
    def prior_start(self) -> dt.date:
        return self.start - dt.timedelta(days=self.days)

    @property
    def fetch_start(self) -> dt.date:
        return min(self.prior_start, self.start - dt.timedelta(days=35))

    @property
    def mid(self) -> dt.date:
        return self.start + dt.timedelta(days=self.days // 2)

    def ts(self, d: dt.date) -> dt.datetime:
        return dt.datetime.combine(d, dt.time())


def as_of_range(as_of: str | dt.datetime, span: dt.timedelta) -> tuple[dt.datetime, dt.datetime]:
    """Half-open range ``[as_of - span, as_of)``."""
    end = to_ts(as_of)
    return end - span, end


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons with NTZ columns need no cast."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def between_ts(col: Column, lo: dt.datetime | dt.date, hi: dt.datetime | dt.date) -> Column:
    """``lo <= col < hi`` on a timestamp column; pushed down to the scan."""
    return (col >= ts_lit(lo)) & (col < ts_lit(hi))


def preview(col: Column, n: int = 150) -> Column:
    return F.substring(col, 1, n)


# Whitespace a Unicode-aware ``str.strip`` removes: Unicode White_Space plus the
# four ASCII separator controls.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing whitespace of any Unicode kind."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_text(col: Column) -> Column:
    """Unicode lower case with all leading and trailing whitespace removed."""
    return F.lower(strip_space(col))


def fold_case(col: Column) -> Column:
    """Text in which letters of any alphabet are equal if they differ only in case.

    Lower case first and then upper case, as some letters have two small forms and some no single capital.
    """
    return F.upper(F.lower(col))


def strip_ascii_space(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def week_start(col: Column) -> Column:
    """The Monday on or before a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "week")


def fx_to_usd(amount: Column, rate: Column) -> Column:
    """Convert an amount with a rate to the base currency: ``amount * rate``."""
    return amount * rate


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_ts(unit: str, col: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to ``unit`` without passing through the session
    time zone, so daylight-saving changes never shift a bucket."""
    c = _col(col)
    seconds = F.date_part(F.lit("SECOND"), c)
    zero = F.lit(0)
    if unit == "hour":
        return c - F.make_dt_interval(zero, zero, F.minute(c), seconds)
    if unit == "minute":
        return c - F.make_dt_interval(zero, zero, zero, seconds)
    if unit == "second":
        return c - F.make_dt_interval(zero, zero, zero, seconds - F.second(c))
    if unit == "day":
        return F.to_date(c).cast("timestamp_ntz")
    if unit in ("week", "month", "quarter", "year"):
        return F.trunc(F.to_date(c), unit).cast("timestamp_ntz")
    raise ValueError(f"unknown unit {unit!r}")


def _micros_of_day(c: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), c)
    return F.hour(c).cast("long") * 3_600_000_000 + F.minute(c).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (``timestamp_ntz``), independent of the session zone.

    Built from zone-free parts (dates and time of day), so wall-clock times
    that a daylight-saving change skips are still exact.
    """
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("long")
    return days * 86_400_000_000 + _micros_of_day(b) - _micros_of_day(a)


_EPOCH = "1970-01-01 00:00:00"


def as_instant(col: str | Column) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``), for event-time
    operators such as watermarks; independent of the session zone."""
    return F.timestamp_micros(micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), col))


def as_wall_clock(col: str | Column) -> Column:
    """An instant (``timestamp``) back to a UTC wall-clock ``timestamp_ntz``."""
    secs = (F.unix_micros(_col(col)) / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, secs)


def register_sql_functions(spark) -> None:
    """Make the column helpers callable from Spark SQL (session-scoped SQL functions)."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fx_to_usd(amount DOUBLE, rate DOUBLE) RETURNS DOUBLE RETURN amount * rate"
    )
