"""Key integrity checks, merges and surrogate keys.

Declared keys are not enforced by files, so these jobs check the data:
duplicates, orphans, NULLs and join fan-out.  Merges return the new state of
a table as a DataFrame; callers write it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import latest_per_key
from ledgerlens.session import checkpoint_root


# ------------------------------------------------------------------ checks
def check_columns(df: DataFrame, not_null: Sequence[str], accepted: dict[str, Sequence[str]]) -> DataFrame:
    """Rows breaking NOT NULL or accepted-values rules, one output row per rule.

    One pass over the data computes every count; NULL is not counted by an
    accepted-values rule.
    """
    specs = [("not_null", c, F.col(c).isNull()) for c in not_null]
    specs += [("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(list(vals))) for c, vals in accepted.items()]
    counts = df.agg(*[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(specs)])
    rows = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
            for i, (rule, col, _) in enumerate(specs)
        ]
    )
    return counts.select(F.inline(rows))


@dataclass(frozen=True)
class RowRule:
    """A rule that every row must keep: its name, when a row breaks it, and the value to report."""

    name: str
    broken: Column
    value: Column


def with_broken_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add ``broken_rules``: the (rule, value) pairs that a row breaks, empty for a good row; one look at each row."""
    checks = [F.when(r.broken, F.struct(F.lit(r.name).alias("rule"), r.value.cast("string").alias("value"))) for r in rules]
    return df.withColumn("broken_rules", F.array_compact(F.array(*checks)))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_name)).where(F.col(count_name) > 1)


def orphan_keys(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or matches no parent row (anti-join keeps NULLs)."""
    parent_keys = parent.select(F.col(parent_on or on).alias(on)).distinct()
    return child.join(parent_keys, on, "left_anti")


def assert_keys(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Pass ``df`` through unchanged, or fail the job if a key repeats.

    The check is a scalar subquery evaluated with the job: on the first action
    it raises an error naming the table and one repeated key, before any row
    is written.
    """
    key = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    example = duplicate_keys(df, keys, "_n").select(key.alias("k")).agg(F.min("k")).scalar()
    message = F.concat(F.lit(f"duplicate key in {table}({', '.join(keys)}): "), example)
    guard = F.when(example.isNotNull(), F.raise_error(message))
    return df.where(guard.isNull())


def join_fanout(fact: DataFrame, dim: DataFrame, key: str, measure: str) -> DataFrame:
    """Rows and measure total with and without a left join to ``dim``.

    The join is not materialized: each fact row is weighted by the number of
    dimension rows sharing its key (1 when there is none), which gives the
    joined totals exactly from one shuffle of the dimension's key counts.
    """
    per_key = dim.groupBy(key).agg(F.count("*").alias("_k"))
    weight = F.coalesce(F.col("_k"), F.lit(1))
    joined = fact.select(key, measure).join(per_key, key, "left")
    return joined.agg(
        F.count("*").alias("base_rows"),
        F.sum(measure).cast("decimal(28,2)").alias("base_notional"),
        F.sum(weight).alias("joined_rows"),
        F.sum(F.col(measure) * weight).cast("decimal(28,2)").alias("joined_notional"),
    ).withColumn("inflated_rows", F.col("joined_rows") - F.col("base_rows"))


@dataclass(frozen=True)
class KeySpec:
    """A declared constraint: primary key, foreign key (with parent) or not null."""

    table: str
    kind: str
    column: str
    parent_table: str | None = None
    parent_column: str | None = None


def audit_constraints(tables: dict[str, DataFrame], specs: Sequence[KeySpec]) -> DataFrame:
    """Test each declared (trusted) constraint; a failing one is marked for demotion.

    NOT NULL checks of one table share a single aggregate; each primary key
    is one grouped count and each foreign key one anti-join, all on pruned
    single-column scans.
    """
    def row(s: KeySpec, violations: Column) -> list[Column]:
        return [
            F.lit(s.table).alias("table_name"),
            F.lit(s.kind).alias("constraint_type"),
            F.lit(s.column).alias("column_name"),
            violations.cast("bigint").alias("violations"),
        ]

    parts = []
    for s in specs:
        df = tables[s.table]
        if s.kind == "PRIMARY KEY":
            v = duplicate_keys(df.select(s.column), [s.column], "_n").agg(F.count("*").alias("v"))
            parts.append(v.select(*row(s, F.col("v"))))
        elif s.kind == "FOREIGN KEY":
            v = orphan_keys(df.select(s.column), tables[s.parent_table], s.column, s.parent_column).agg(F.count("*").alias("v"))
            parts.append(v.select(*row(s, F.col("v"))))
        elif s.kind != "NOT NULL":
            raise ValueError(f"unknown constraint kind {s.kind!r}")
    by_table: dict[str, list[KeySpec]] = {}
    for s in specs:
        if s.kind == "NOT NULL":
            by_table.setdefault(s.table, []).append(s)
    for table, table_specs in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(s.column).isNull()).alias(f"v{i}") for i, s in enumerate(table_specs)])
        structs = [F.struct(*row(s, F.col(f"v{i}"))) for i, s in enumerate(table_specs)]
        parts.append(counts.select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0).withColumn("demote", ~F.col("passed"))


# ------------------------------------------------------------------ merges
def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Update matching keys from the source (deduped to its first row per key by
    ``order``) and insert the rest.  Re-running with the same source is a no-op."""
    src = latest_per_key(source, keys, order)
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src.select(*target.columns))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is not in the target; target rows never change.

    Every source row of an unseen key lands, duplicates included.
    """
    new = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def extend_history(stored: DataFrame | None, rows: DataFrame, key: str, value: str, at: str) -> DataFrame:
    """Versions of ``value`` per ``key``, each valid from its first row until the next version begins.

    ``rows`` come after all rows loaded before, by ``at``.  They are compared with each key's open version: a row
    with the same value (NULL is a value) changes nothing, another one closes that version and opens the next.
    Closed versions, and keys without new rows, are passed through.  Loads in one or several parts give the
    same versions; repeated rows count once.
    """
    new = rows.select(key, F.col(at).alias("valid_from"), value, F.lit(None).cast("long").alias("version"))
    if stored is not None:
        loaded = stored.join(rows.select(key).distinct(), key, "left_semi").where("is_current")
        new = new.unionByName(loaded.select(*new.columns))
    # The open version stands first, also where a new row has its time.
    by_time = Window.partitionBy(key).orderBy("valid_from", F.col("version").asc_nulls_last(), value)
    before = F.lag(F.struct(F.col(value))).over(by_time)
    starts = new.withColumn("_new", before.isNull() | ~before[value].eqNullSafe(F.col(value))).where("_new")
    numbered = starts.select(
        key,
        (F.row_number().over(by_time) + F.coalesce(F.max("version").over(Window.partitionBy(key)), F.lit(1)) - 1).cast("long").alias("version"),
        value,
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    if stored is None:
        return numbered
    return stored.join(loaded.select(key, "version"), [key, "version"], "left_anti").select(*numbered.columns).unionByName(numbered)


def update_rows(df: DataFrame, changes: DataFrame, keys: Sequence[str], updated_at: Column | None = None) -> DataFrame:
    """Partial update: non-NULL columns of ``changes`` replace those of matching rows.

    Soft delete, restore, toggles and "mark used" are updates of one flag
    column.  ``updated_at`` (if given) is stamped on changed rows.
    """
    cols = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = df.join(ch, list(keys), "left")
    out = joined.select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns],
        F.col("_hit"),
    )
    if updated_at is not None and "updated_at" in df.columns:
        out = out.withColumn("updated_at", F.when(F.col("_hit"), updated_at).otherwise(F.col("updated_at")))
    return out.drop("_hit")


def delete_cascade(parent: DataFrame, child: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows with the given ids and every child row pointing to them.

    Child rows with NULL or unknown keys stay.
    """
    doomed = ids.select(key).distinct()
    kept_parent = parent.join(doomed, key, "left_anti").select(*parent.columns)
    return kept_parent, child.join(doomed, key, "left_anti").select(*child.columns)


# ---------------------------------------------------------- surrogate keys
def number_rows(df: DataFrame, order: Sequence[str], name: str, base: Column | int = 0) -> DataFrame:
    """Consecutive integers ``base + 1, base + 2, ...`` in ``order``, computed in parallel.

    The rows are range-partitioned and sorted, so partition ``i`` holds keys
    below those of partition ``i + 1``; the ordered rows are checkpointed to
    pin that layout.  Each partition's row count gives its offset (a table
    with one row per partition), and a row's number is its partition offset
    plus its position inside the partition.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    base_col = base if isinstance(base, Column) else F.lit(base)
    # One row per partition: a bounded, broadcastable side.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (base_col + F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def assign_surrogate_keys(existing: DataFrame | None, business: DataFrame, key: str, name: str) -> DataFrame:
    """Stable surrogate keys: existing ``(key, name)`` pairs are kept; unseen keys
    get ``max + 1, max + 2, ...`` in ascending business-key order."""
    distinct = business.select(key).where(F.col(key).isNotNull()).distinct()
    if existing is None:
        return number_rows(distinct, [key], name)
    new = distinct.join(existing.select(key), key, "left_anti")
    top = existing.agg(F.coalesce(F.max(name), F.lit(0)).alias("m")).scalar()
    return existing.select(key, name).unionByName(number_rows(new, [key], name, top))
