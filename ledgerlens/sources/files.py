"""Reading raw files: time-windowed scans and landing files as they are."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.common import between_ts


def scan_window(
    df: DataFrame,
    ts: str,
    start: dt.datetime | dt.date,
    end: dt.datetime | dt.date,
    in_filters: dict[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Rows with ``ts`` in ``[start, end)`` and each column in its IN list.

    An empty list means no filter on that column.  Both predicates are plain
    comparisons, so Parquet receives them as pushed filters.
    """
    out = df.where(between_ts(F.col(ts), start, end))
    for col, values in (in_filters or {}).items():
        if values:
            out = out.where(F.col(col).isin(list(values)))
    return out


def land_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    as_of: dt.datetime | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load CSV or Parquet files as they are, with the declared schema, adding the
    source file of each row and the ingest time (``as_of``, default now)."""
    reader = spark.read.schema(schema).options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(path)
    stamp = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.current_timestamp().cast("timestamp_ntz")
    return df.select("*", F.col("_metadata.file_path").alias("source_file"), stamp.alias("ingested_at"))
