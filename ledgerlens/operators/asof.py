"""As-of lookups: the latest known value at the time of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.common import micros_between


def asof_fill(facts: DataFrame, values: DataFrame, keys: list[str], fact_ts: str, value_ts: str, value: str, slice_seconds: int = 60) -> DataFrame:
    """Attach to each fact the latest non-NULL ``value`` on or before its time, per ``keys``.

    Times are dates or ``timestamp_ntz``.  Of several values at one instant the greatest counts.  Facts
    without an earlier value, a key or a time get NULL; all facts stay, repeated ones too.

    A busy key spreads over many tasks: facts and values first shrink to one row per key and instant, and
    each slice of time is swept by itself.  What a slice starts with comes from a table of every earlier
    slice's last value, which has at most one row per key and slice.
    """
    at = lambda c: F.col(c).cast("timestamp_ntz")
    asked = facts.select(*keys, at(fact_ts).alias("_t"), F.lit(None).cast(values.schema[value].dataType).alias("_v"), F.lit(True).alias("_asked"))
    known = values.where(F.col(value).isNotNull()).select(*keys, at(value_ts).alias("_t"), F.col(value).alias("_v"), F.lit(False).alias("_asked"))
    since = micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("_t"))
    points = (
        asked.unionByName(known)
        .dropna(subset=[*keys, "_t"])
        .groupBy(*keys, "_t")
        .agg(F.max("_v").alias("_v"), F.max("_asked").alias("_asked"))
        .withColumn("_slice", F.floor(since / (slice_seconds * 1_000_000)))
    )
    within = Window.partitionBy(*keys, "_slice").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    swept = points.withColumn("_v", F.last("_v", ignorenulls=True).over(within)).where("_asked")

    last = F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col("_t")))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy(*keys, "_slice").agg(last.alias("_last")).select(*keys, "_slice", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = swept.join(carried, [*keys, "_slice"]).select(*keys, "_t", F.coalesce("_v", "_carried").alias(value))
    return facts.withColumn("_t", at(fact_ts)).join(found, [*keys, "_t"], "left").select(*[facts[c] for c in facts.columns], value)
