"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema skips inference, keeps column types stable
across files and lets Catalyst prune columns and push filters into the
Parquet scan.  Timestamps are ``timestamp_ntz``: UTC wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()
CREDITS = DecimalType(18, 6)


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "query_history": _schema(
        ("query_id", S), ("query_text", S), ("query_type", S), ("query_parameterized_hash", S),
        ("execution_status", S), ("user_name", S), ("warehouse_name", S), ("warehouse_size", S),
        ("database_name", S), ("schema_name", S), ("start_time", TS), ("end_time", TS),
        ("total_elapsed_time", L), ("execution_time", L), ("compilation_time", L),
        ("queued_overload_time", L), ("queued_provisioning_time", L), ("bytes_scanned", L),
        ("bytes_spilled_to_local_storage", L), ("bytes_spilled_to_remote_storage", L),
        ("partitions_scanned", L), ("partitions_total", L), ("rows_produced", L),
        ("is_client_generated_statement", B), ("loaded_at", TS),
    ),
    "metering_history": _schema(
        ("service_type", S), ("entity_id", L), ("name", S), ("database_name", S),
        ("start_time", TS), ("end_time", TS), ("credits_used_compute", CREDITS),
        ("credits_used_cloud_services", CREDITS), ("credits_used", CREDITS),
        ("bytes_inserted", L), ("files_inserted", L), ("loaded_at", TS),
    ),
    "warehouse_load": _schema(
        ("warehouse_id", L), ("warehouse_name", S), ("start_time", TS), ("end_time", TS),
        ("avg_running", D), ("avg_queued_load", D), ("avg_queued_provisioning", D), ("avg_blocked", D),
    ),
    "warehouse_events": _schema(
        ("timestamp", TS), ("warehouse_id", L), ("warehouse_name", S), ("cluster_number", I),
        ("event_name", S), ("event_reason", S), ("event_state", S), ("user_name", S),
    ),
    "table_storage": _schema(
        ("table_id", L), ("table_catalog", S), ("table_schema", S), ("table_name", S),
        ("table_type", S), ("clustering_key", S), ("row_count", L), ("bytes", L),
        ("active_bytes", L), ("time_travel_bytes", L), ("failsafe_bytes", L),
        ("retained_for_clone_bytes", L), ("retention_time", I), ("created", TS),
        ("last_altered", TS), ("deleted", TS),
    ),
    "refresh_history": _schema(
        ("name", S), ("state", S), ("state_code", S), ("state_message", S), ("refresh_action", S),
        ("refresh_trigger", S), ("refresh_start_time", TS), ("refresh_end_time", TS),
        ("data_timestamp", TS), ("target_lag_sec", L), ("refresh_mode", S), ("refresh_mode_reason", S),
    ),
    "shop_orders": _schema(
        ("order_id", L), ("customer_id", L), ("order_ts", TS), ("status", S),
        ("amount", DecimalType(12, 2)), ("updated_at", TS), ("ingested_at", TS),
    ),
    "shop_customers": _schema(
        ("customer_id", L), ("name", S), ("email", S), ("region", S), ("country", S),
        ("signup_ts", TS), ("updated_at", TS),
    ),
    "daily_prices": _schema(
        ("price_date", DT), ("ticker", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("volume", L), ("source", S), ("ingested_at", TS),
    ),
    "trades": _schema(
        ("trade_id", L), ("account_id", L), ("ticker", S), ("side", S), ("quantity", L),
        ("price", DecimalType(18, 4)), ("notional", DecimalType(18, 2)),
        ("commission", DecimalType(18, 2)), ("trade_date", DT), ("ingested_at", TS),
    ),
    "brokerage_users": _schema(
        ("user_id", L), ("name", S), ("country", S), ("segment", S), ("signup_date", DT),
        ("exported_at", TS),
    ),
    "brokerage_accounts": _schema(
        ("account_id", L), ("user_id", L), ("account_type", S),
        ("opening_balance", DecimalType(18, 2)), ("opened_date", DT),
    ),
    "insights": _schema(
        ("insight_id", L), ("query_id", S), ("query_parameterized_hash", S), ("warehouse_name", S),
        ("insight_type_id", S), ("insight_topic", S), ("message", S), ("suggestions", ArrayType(S)),
        ("is_opportunity", B), ("start_time", TS), ("total_elapsed_time", L),
    ),
    "transfers": _schema(
        ("transfer_id", L), ("start_time", TS), ("end_time", TS), ("transfer_type", S), ("source_cloud", S),
        ("source_region", S), ("target_cloud", S), ("target_region", S), ("bytes_transferred", L),
    ),
    "news": _schema(("ticker", S), ("position", I), ("title", S), ("publisher", S)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, root).trades``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def query_log(spark: SparkSession, root: str, landed: str | None = None) -> DataFrame:
    """The raw query log of ``root``, or, with ``landed``, the one that the landing
    stream keeps there (stored by load date, so reports read only the dates they need)."""
    if landed is None:
        return read_table(spark, root, "query_history")
    from ledgerlens.streaming.jobs import landed_deliveries

    return landed_deliveries(spark, landed, SCHEMAS["query_history"])
