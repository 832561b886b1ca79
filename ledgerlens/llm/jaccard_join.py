"""Near duplicates by an exact Jaccard self-join on word shingles, with adaptive multi-match prefixes.

Shingles are ordered from rare to frequent.  Two similar sets then share one shingle within their first
few, and k shingles within k - 1 more.  Every document lengthens its prefix while that lowers the
expected number of candidates, and a pair is compared only if it shares as many prefix shingles as the
shorter of its two extensions asks for.

Equal sets are one set throughout.  Frequencies come from packed blocks of hashes, dealt by hash range.
Most texts are like no other, and part of their shingles, in an order that costs nothing to know, is enough
to find that.  All shingles are dealt out only for the rest.
Large groups of near copies never turn into all of their pairs: each set is first compared with the
plainest set that it shares a prefix shingle with, and later only pairs that are still apart count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm.arrays import Words, mix, shingles
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shuffle_files import drop_finished_shuffles
from ledgerlens.session import checkpoint_root

#: Least similarity in percent: the intersection's size by the union's.
PERCENT = 75

#: Prefix shingles that a pair may be asked to share, at most.
MOST_MATCHES = 8

#: Columns with a set's parity map: each bit tells whether an odd number of its shared shingles falls on it.
PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]

#: Shingles in at least one of so many texts are counted apart, as one range would get too many rows.
COMMON = 100

#: Shingles in a range, at most on average, and shingles of a range that are unpacked at once.
RANGE, UNPACKED = 8_000_000, 250_000

#: Bits of a shingle's hash, once common ones are told apart.
BITS = 48

#: Steps by which the number of a shingle's sets is rounded, for each factor of e; common shingles come behind all others.
STEPS, LAST = 500, 1 << 14

#: Bits of the map of sets that may have a similar one: 8 MB.  When it fills up, more sets than needed are counted whole.
MAP = 1 << 26

#: Texts hashed at once, and texts whose shingles are packed together.
_SLICE, _PACK = 2000, 4000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a column: first row, shingle hashes, where each row's begin, and each set's id."""
    for low in range(0, len(column), _SLICE):
        values, begin = shingles(Words(column.slice(low, _SLICE)), size)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)))
        names = mix(total[begin[1:]] - total[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)
        yield low, values, begin, names


def _summaries(batches: Iterator[pa.RecordBatch], key: str, text: str, size: int) -> Iterator[pa.RecordBatch]:
    """A row for each text, and rows for shingles that many texts of a slice have."""
    for batch in batches:
        for low, values, begin, names in _sets(batch[text], size):
            n = np.diff(begin)
            yield pa.RecordBatch.from_pydict(
                {key: batch[key].slice(low, len(n)), "n_shingles": pa.array(n, pa.int64()), "name": pa.array(names), "shingle": pa.nulls(len(n), pa.int64()), "sets": pa.nulls(len(n), pa.int64())}
            )
            one = np.unique(names, return_index=True)[1]
            found, counts = np.unique(np.concatenate([values[begin[i] : begin[i + 1]] for i in one] or [values]), return_counts=True)
            common = counts >= max(3, len(n) // COMMON)
            rows = int(common.sum())
            yield pa.RecordBatch.from_pydict(
                {key: pa.nulls(rows, batch[key].type), "n_shingles": pa.nulls(rows, pa.int64()), "name": pa.nulls(rows, pa.int64()), "shingle": pa.array(found[common].view(np.int64)), "sets": pa.array(counts[common], pa.int64())}
            )


def _ordered(shingles: np.ndarray, sets: np.ndarray, first: int = 0) -> np.ndarray:
    """Shingles as numbers that sort from rare to frequent: the rounded logarithm of their sets, then the hash."""
    return ((np.log(sets) * STEPS).astype(np.int64) + first << BITS) | shingles.view(np.int64)


def _expected_sets(ordered: np.ndarray) -> np.ndarray:
    return np.exp((ordered >> BITS) / STEPS)


def _smallest(numbers: np.ndarray) -> bytes:
    """The numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(numbers.max())).tobytes()


def _width(ranges: int) -> int:
    """Hashes in a range."""
    return -(-(1 << BITS) // ranges)


def _steps(ranges: int) -> int:
    """Different upper halves that hashes can have within a range."""
    return (_width(ranges) - 1 >> 32) + 1


def _sample(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which shingles are among the first three eighths of their sets, in an order that is the same for all sets.

    At most a quarter of a set is missing from a similar one, so these hold an eighth that both sets have, or
    eight shingles if that is more.
    """
    n = np.diff(begin)
    row = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((mix(values), row))
    first = np.zeros(len(values), bool)
    first[order] = np.arange(len(values)) - begin[row] < (n + np.maximum(8, n // 8) - -(-PERCENT * n // 100))[row]
    return first


def _packed(batches: Iterator[pa.RecordBatch], text: str, size: int, common: np.ndarray, ranges: int, among: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Shingles in blocks by hash range: all of the sets on the map ``among`` or, without one, a part of every set's.

    Common ones are only listed with their sets.
    """
    kind = {"range": pa.int32(), "shingles": pa.binary(), "steps": pa.binary(), "owners": pa.binary(), "names": pa.binary()}
    for batch in (whole.slice(k, _PACK) for whole in batches for k in range(0, len(whole), _PACK)):
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for _, values, begin, names in _sets(batch[text], size):
            owner = np.repeat(names, np.diff(begin))
            first = np.zeros(len(names), bool)
            first[np.unique(names, return_index=True)[1]] = True
            if among is None:
                keep = np.repeat(first, np.diff(begin)) & _sample(values, begin)
            else:
                place = names & (MAP - 1)
                keep = np.repeat(first & (among.value[place >> 6] >> (place & 63) & 1 == 1), np.diff(begin))
            parts.append((values[keep], owner[keep]))
        values, owner = (np.concatenate(x) for x in zip(*parts))
        if len(common):
            place = np.minimum(np.searchsorted(common, values), len(common) - 1)
            is_common = common[place] == values
        else:
            is_common = np.zeros(len(values), bool)
        rows: dict[str, list] = {k: [] for k in kind}
        if is_common.any():
            rows["range"].append(int(values[0] % np.uint64(ranges)))
            for k, v in (("shingles", values[is_common]), ("steps", b""), ("owners", b""), ("names", owner[is_common])):
                rows[k].append(bytes(v))
        values, owner = values[~is_common] >> np.uint64(64 - BITS), owner[~is_common]
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        width = _width(ranges)
        cuts = np.searchsorted(values, np.arange(1, ranges, dtype=np.uint64) * np.uint64(width))
        for k, (a, b) in enumerate(zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(values)])))):
            if a < b:
                names, which = np.unique(owner[a:b], return_inverse=True)
                within = values[a:b] - np.uint64(k * width)
                rows["range"].append(k)
                # In this order the upper halves only ever step up, so it's enough to know how many have each.
                rows["shingles"].append(within.astype(np.uint32).tobytes())
                rows["steps"].append(_smallest(np.bincount((within >> np.uint64(32)).astype(np.int64), minlength=_steps(ranges))))
                rows["owners"].append(_smallest(which))
                rows["names"].append(names.tobytes())
        yield pa.RecordBatch.from_pydict({k: pa.array(v, kind[k]) for k, v in rows.items()})


class _Block:
    """Packed shingles of one range and the sets that have them, cut into parts that are unpacked one at a time."""

    def __init__(self, shingles: pa.Scalar, steps: pa.Scalar, owners: pa.Scalar, names: np.ndarray, ranges: int, cuts: np.ndarray):
        self.lower = np.frombuffer(shingles.as_buffer(), np.uint32)
        sizes = np.frombuffer(steps.as_buffer(), f"u{len(steps.as_buffer()) // _steps(ranges)}")
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.names = names
        self.owners = np.frombuffer(owners.as_buffer(), f"u{len(owners.as_buffer()) // len(self.lower)}")
        self.cuts = np.concatenate(([0], np.searchsorted(self._values(0, len(self.lower)), cuts), [len(self.lower)]))

    def _values(self, low: int, high: int) -> np.ndarray:
        upper = np.searchsorted(self.ends, np.arange(low, high), "right").astype(np.uint64)
        return (upper << np.uint64(32)) | self.lower[low:high]

    def part(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        low, high = self.cuts[k], self.cuts[k + 1]
        return self._values(low, high), self.names[self.owners[low:high]]


def _shared(batches: Iterator[pa.RecordBatch], common: np.ndarray, counts: np.ndarray, ranges: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Shingles that two sets or more have, numbered from rare to frequent: a row for each of these sets."""
    schema = ("name", "shingle")
    blocks: dict[int, list[_Block]] = {}
    width = _width(ranges)
    cuts = np.array([i * width // parts for i in range(1, parts)], np.uint64)
    for batch in batches:
        for k, of in enumerate(batch["range"].to_pylist()):
            names = np.frombuffer(batch["names"][k].as_buffer(), np.int64)
            if not len(batch["owners"][k].as_buffer()):
                values = np.frombuffer(batch["shingles"][k].as_buffer(), np.uint64)
                sets = counts[np.searchsorted(common, values)]
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(_ordered(values >> np.uint64(64 - BITS), sets, LAST))], schema)
                continue
            blocks.setdefault(of, []).append(_Block(*(batch[c][k] for c in ("shingles", "steps", "owners")), names, ranges, cuts))
    for of, own in blocks.items():
        for part in range(parts):
            values, names = (np.concatenate(x) for x in zip(*(block.part(part) for block in own)))
            order = np.argsort(values)
            values, names = values[order], names[order]
            same = values[1:] == values[:-1]
            keep = np.concatenate((same, [False])) | np.concatenate(([False], same))
            values, names = values[keep[: len(values)]] + np.uint64(of * width), names[keep[: len(names)]]
            order = np.lexsort((names, values))
            values, names = values[order], names[order]
            new = np.concatenate(([True], (values[1:] != values[:-1]) | (names[1:] != names[:-1])))[: len(values)]
            values, names = values[new], names[new]
            _, which, sets = np.unique(values, return_inverse=True, return_counts=True)
            many = sets[which] > 1
            names, values = names[many], _ordered(values[many], sets[which][many])
            for k in range(0, len(names), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[k : k + 100_000]) for x in (names, values)], schema)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Two sets differ in at least as many shingles as their maps do in bits."""
    bits = mix(shingles.view(np.uint64)) % np.uint64(64 * len(PARITY))
    odd = np.bincount(bits.astype(np.int64), minlength=64 * len(PARITY)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix shingles of each set, with their places in the order from rare to frequent."""
    names = ("shingle", "name", "n", "alone", "place", "matches", *PARITY)
    for batch in batches:
        own = batch["shared"]
        begin = own.offsets.to_numpy() - own.offsets[0].as_py()
        shingles = np.asarray(own.flatten())
        rows = [np.zeros((0, len(names)), np.int64)]
        for name, n, low, high in zip(batch["name"].to_pylist(), batch["n"].to_pylist(), begin[:-1], begin[1:]):
            alone = n - (high - low)  # no other set has these, and they come first
            cost = np.concatenate(([0], np.cumsum(_expected_sets(shingles[low:high]) - 1)))
            length = n - -(-PERCENT * n // 100) + np.arange(1, MOST_MATCHES + 1)
            length = length[length <= n]
            expected = cost[np.maximum(length - alone, 0)] / np.arange(1, len(length) + 1)
            matches = int(expected.argmin()) + 1
            prefix = np.empty((max(0, int(length[matches - 1]) - alone), len(names)), np.int64)
            prefix[:, 0] = shingles[low : low + len(prefix)]
            prefix[:, 1:4] = name, n, alone
            prefix[:, 4] = alone + np.arange(len(prefix))
            prefix[:, 5:] = matches, *_parity(shingles[low:high])
            rows.append(prefix)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(rows).T.copy()], names)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of set names whose sets are similar enough."""
    side = lambda c: sets.select(F.col("name").alias(c), F.col("n").alias(f"n_{c}"), F.col("shared").alias(f"own_{c}"))
    both = F.size(F.array_intersect("own_a", "own_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where((100 + PERCENT) * both >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _links(sets: DataFrame) -> DataFrame:
    """Pairs of similar sets that connect every two sets which any chain of similar sets connects."""
    columns = ["shingle", "name", "n", "alone", "place", "matches", *PARITY]
    postings = sets.mapInArrow(_prefixes, ", ".join(f"{c} long" for c in columns)).checkpoint()
    plainest = postings.groupBy("shingle").agg(F.min(F.struct("alone", "name")).alias("first"))
    chosen = postings.join(plainest, "shingle").groupBy("name").agg(F.min("first").alias("first"))
    stars = _similar(chosen.select(F.col("first.name").alias("a"), F.col("name").alias("b")).where("a <> b"), sets).checkpoint()
    # What is still apart: pairs where at least one side isn't with the plainest set of their shingle.
    parts = connected_components(stars).select(F.col("a").alias("name"), F.col("b").alias("home"))
    home = postings.join(parts, "name", "left").withColumn("home", F.coalesce("home", "name"))
    step = F.floor(F.log(F.col("n")) / F.log(F.lit(1.1))).cast("int")  # classes of size, so few are within reach
    home = home.withColumn("class", step)
    hosts = home.join(plainest, "shingle").where("name = first.name").select("shingle", F.col("home").alias("host"))
    apart = home.join(hosts, "shingle").where("home <> host").drop("host")
    reach = int(np.ceil(np.log(100 / PERCENT) / np.log(1.1))) + 1
    left = apart.select(
        "shingle",
        F.explode(F.sequence(F.col("class") - reach, F.col("class") + reach)).alias("class"),
        *[F.col(c).alias(f"{c}_a") for c in ("name", "n", "alone", "place", "matches", "home", *PARITY)],
    )
    asked = F.least("matches_a", "matches")
    both = F.col("n_a") + F.col("n")
    # A pair's first shared shingles leave enough room behind them in both sets.
    room = F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place")) + asked - 1
    # The sets differ in the shingles that no other set has, and in one for each bit that differs.
    differ = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(c))) for c in PARITY), F.col("alone_a") + F.col("alone"))
    near = ((100 + PERCENT) * room >= PERCENT * both) & ((100 + PERCENT) * differ <= (100 - PERCENT) * both)
    found = left.join(home, ["shingle", "class"]).where((F.col("home_a") != F.col("home")) & near)
    pairs = (
        found.select(F.least("name_a", "name").alias("a"), F.greatest("name_a", "name").alias("b"), "shingle", asked.alias("asked"))
        .distinct()
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.min("asked").alias("asked"))
        .where("n >= asked")
        .select("a", "b")
    )
    return stars.union(_similar(pairs, sets))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """Key, ``n_shingles`` and ``component_id`` (the least key that links reach) of every document.

    Texts link when the sets of their runs of ``size`` words, A-Z read as a-z, have a Jaccard similarity
    of 0.75 or more.  A shorter text is one run; null and empty texts link with nothing.  Repeated rows
    stay and share a component.  Keys must not be null.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(key, text)
    schema = docs.select(key, *[F.lit(0).cast("long").alias(c) for c in ("n_shingles", "name", "shingle", "sets")]).schema
    for field in schema:
        field.nullable = True
    summary = docs.mapInArrow(lambda b: _summaries(b, key, text, size), schema).checkpoint()
    rows = summary.where("n_shingles IS NOT NULL").drop("shingle", "sets")
    texts, total = rows.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    least = texts // COMMON
    often = summary.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("sets").alias("sets")).where(F.col("sets") >= max(100, least)).toArrow()
    common = often["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    shared = spark.sparkContext.broadcast((common[order], often["sets"].to_numpy()[order]))

    def several_have(total: int, among: Broadcast | None) -> DataFrame:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE))
        parts = max(1, -(-total // (ranges * UNPACKED)))
        packed = docs.mapInArrow(lambda b: _packed(b, text, size, shared.value[0], ranges, among), "range int, shingles binary, steps binary, owners binary, names binary")
        return packed.repartitionById(ranges, F.col("range")).mapInArrow(lambda b: _shared(b, *shared.value, ranges, parts), "name long, shingle long")

    names = rows.where("n_shingles > 0").groupBy("name").agg(F.first("n_shingles").alias("n"), F.min(key).alias("least"))
    part = several_have(total * 3 // 8 + 8 * texts, None).groupBy("name").agg(F.count("*").alias("found"))
    # The smaller of two similar sets has at least ``least`` shingles, and an eighth of them is found in both.
    least = F.expr(f"({PERCENT} * n + 99) div 100")
    similar = part.join(names, "name").where(F.col("found") >= F.least(least, F.greatest(F.lit(8), F.floor(least / 8))))
    place = F.col("name").bitwiseAND(MAP - 1)
    bits = similar.withColumn("place", place).groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits"), F.sum("n").alias("n")).toArrow()
    among = np.zeros(MAP // 64, np.int64)
    among[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    found = several_have(int(bits["n"].to_numpy().sum()), spark.sparkContext.broadcast(among))
    own = found.groupBy("name").agg(F.sort_array(F.collect_set("shingle")).alias("shared"))
    # A set can only be similar to another if others have three quarters of it.
    sets = own.join(names, "name").where(100 * F.size("shared") >= PERCENT * F.col("n")).select("name", "n", "shared").checkpoint()
    drop_finished_shuffles(spark)  # those with all shingles

    parts = connected_components(_links(sets)).select(F.col("a").alias("name"), F.col("b").alias("part"))
    placed = names.join(parts, "name", "left").withColumn("part", F.coalesce("part", "name"))
    heads = placed.groupBy("part").agg(F.min("least").alias("component_id"))
    named = placed.join(heads, "part").select("name", "component_id")
    return rows.join(named, "name", "left").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, directly or through others."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
