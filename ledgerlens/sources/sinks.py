"""Writing results: tables in a folder and CSV extracts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new ``path`` (``mode='error'``: an existing path fails).

    Jobs write each result once, to a fresh folder or a new version (see
    :func:`write_version`), so nothing a caller pointed at is ever replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_csv(df: DataFrame, path: str, mode: str = "error") -> str:
    """UTF-8 CSV with a header line; text with commas, quotes or newlines is quoted.

    Quotes inside values are escaped by doubling them and multi-line values
    stay in one quoted field, so reading back with ``read_csv`` round-trips.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return path


# Read-side marker for a quoted empty field, so it stays an empty string
# while an unquoted empty field reads as NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV extract written by :func:`export_csv` back with its schema."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


_VERSION = re.compile(r"^v(\d+)(?:-[0-9a-f]+)?$")


def version_dirs(spark: SparkSession, base: str) -> list[tuple[int, str, bool]]:
    """(number, path, complete) for every version folder under ``base``."""
    fs, p = filesystem(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if st.isDirectory() and m:
            complete = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), st.getPath().toString(), complete))
    return sorted(out)


def versions(spark: SparkSession, base: str, complete_only: bool = True) -> list[int]:
    """Version numbers stored under ``base`` (empty if none).

    A version is complete once a write of it has its ``_SUCCESS`` marker; a
    folder left by a failed write is skipped by readers and never removed.
    """
    return sorted({n for n, _, done in version_dirs(spark, base) if done or not complete_only})


def version_path(spark: SparkSession, base: str, n: int) -> str | None:
    """A complete copy of version ``n`` (replays write identical copies)."""
    done = [path for k, path, ok in version_dirs(spark, base) if k == n and ok]
    return done[0] if done else None


def read_latest(spark: SparkSession, base: str, below: int | None = None) -> DataFrame | None:
    """The newest complete version under ``base`` (below ``below`` if given), or None."""
    vs = [v for v in versions(spark, base) if below is None or v < below]
    return spark.read.parquet(version_path(spark, base, vs[-1])) if vs else None


def write_version(df: DataFrame, base: str, n: int | None = None) -> str:
    """Write ``df`` once as version ``n`` (default: the next number) under ``base``.

    Each write goes to its own folder ``v<n>-<id>``, so a replayed write of
    the same version adds a copy instead of replacing anything.
    """
    if n is None:
        vs = versions(df.sparkSession, base, complete_only=False)
        n = (vs[-1] + 1) if vs else 1
    path = f"{base}/v{n}-{uuid.uuid4().hex[:12]}"
    df.write.mode("error").parquet(path)
    return path
