"""Content bank, insights, pool auto-suspend, quotes, news and transfers on small built rows."""

from __future__ import annotations

import datetime as dt
import json

from ledgerlens.functions.common import AnalysisWindow
from ledgerlens.operators import finance as fin
from ledgerlens.operators import forensics as fx

T = dt.datetime


def _dims(spark):
    topics = spark.createDataFrame([(1, "Ethics"), (2, "Money")], "id long, name string")
    ages = spark.createDataFrame([(1, "Builders"), (2, "Leaders")], "id long, label string")
    return topics, ages


def test_recent_news_cuts_before_dropping_empty_titles(spark):
    rows = [("aaa", i, "" if i == 2 else f"t{i}", "p") for i in range(1, 9)]
    got = fin.recent_news(spark.createDataFrame(rows, "ticker string, position int, title string, publisher string")).collect()
    assert [r.position for r in got] == [1, 3, 4, 5, 6] and {r.ticker for r in got} == {"AAA"}


def test_transfer_by_route_ranks_routes(spark):
    rows = [(T(2025, 4, 2), "REPLICATION", "AWS", "us-east-1", "AZURE", "westeurope", 2 * 1024**4),
            (T(2025, 4, 3), "REPLICATION", "AWS", "us-east-1", "AZURE", "westeurope", 1024**4),
            (T(2025, 4, 3), "COPY", "AWS", "us-east-1", "AWS", "us-west-2", 1024**4),
            (T(2025, 3, 3), "COPY", "AWS", "us-east-1", "AWS", "us-west-2", 9 * 1024**4)]
    df = spark.createDataFrame(rows, "start_time timestamp_ntz, transfer_type string, source_cloud string, source_region string, target_cloud string, target_region string, bytes_transferred long")
    got = {(r.route, r.bucket.day): (r.tb, r.window_tb, r.rank) for r in fx.transfer_by_route(df, AnalysisWindow.of()).collect()}
    assert got[("REPLICATION AWS/us-east-1 -> AZURE/westeurope", 2)] == (2.0, 3.0, 1)
    assert got[("COPY AWS/us-east-1 -> AWS/us-west-2", 3)] == (1.0, 1.0, 2)
