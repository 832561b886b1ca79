"""Region history over several loads, and the order feed split into good and quarantined rows."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.operators.integrity import extend_history

ROWS = "id long, at timestamp_ntz, place string"


def day(n):
    return dt.datetime(2025, 1, n)


def test_history_closes_the_open_version(spark):
    first = [(1, day(1), "A"), (1, day(2), "A"), (2, day(1), None), (2, day(1), None), (3, day(1), "C")]
    later = [(1, day(5), "A"), (1, day(6), "B"), (1, day(7), "A"), (2, day(5), "B"), (4, day(5), "D"), (4, day(6), None)]
    load = lambda stored, rows: extend_history(stored, spark.createDataFrame(rows, ROWS), "id", "place", "at")
    whole = sorted(load(None, first + later).collect())
    assert sorted(load(load(None, first), later).collect()) == whole
    assert [tuple(r) for r in whole] == [
        (1, 1, "A", day(1), day(6), False), (1, 2, "B", day(6), day(7), False), (1, 3, "A", day(7), None, True),
        (2, 1, None, day(1), day(5), False), (2, 2, "B", day(5), None, True), (3, 1, "C", day(1), None, True),
        (4, 1, "D", day(5), day(6), False), (4, 2, None, day(6), None, True),
    ]
