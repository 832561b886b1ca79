"""Tell most rows apart by a bitmap of hashed keys, so that only the others move to a join.

The bitmap has a fixed size, however many keys there are, so every task can have all of it.  A row that it
lets through may still have none of the keys, and needs an exact join; the more keys there are, the more
such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Bits of the map: 2 MB.
BITS = 1 << 24


def _place(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(BITS - 1)


def with_keys(rows: DataFrame, keys: DataFrame, key: str, present: bool = True) -> DataFrame:
    """The rows whose ``key`` may be in ``keys`` or, if not ``present``, those whose key surely isn't.

    The two parts together are all rows.
    """
    places = keys.select(_place(key).alias("_place"))
    words = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, CAST(_place & 63 AS INT)))").alias("_bits"))
    own = _place(key)
    found = (F.shiftright(own, 6) == F.col("_word")) & (F.getbit("_bits", own.bitwiseAND(63).cast("int")) == 1)
    return rows.join(F.broadcast(words), found, "left_semi" if present else "left_anti")
