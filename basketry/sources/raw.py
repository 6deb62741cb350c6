"""Declared schemas of the raw exports and readers for them.

Reading with a declared schema (instead of inferring it) keeps the column types
stable across exports and lets the Parquet reader prune columns and push filters.
Every reader returns a lazy DataFrame; nothing is read until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "txn_lines": _schema(
        ("store_name", S), ("order_no", S), ("customer_id", S), ("product_id", S),
        ("line_no", I), ("order_date", S), ("invoice_date", S), ("shipment_date", S),
        ("reminder_date", S), ("quantity", I), ("global_line_total_exc_vat", S),
        ("discount_percent", S), ("order_type", S), ("payment_method", S), ("is_lens", S),
        ("loaded_at", TS),
    ),
    "products": _schema(
        ("product_id", S), ("name", S), ("category", S), ("type", S), ("brand", S),
        ("manufacturer", S), ("pack_qty", S), ("daysperlens", S), ("product_lifecycle", S),
        ("telesales_only", I), ("promotional_product", I), ("average_cost", S),
        ("created_at", S), ("updated_at", S),
    ),
    "brand_lookup": _schema(("name", S), ("mod_brand", S)),
    "new_products": _schema(("product_id", S), ("listed_on", S)),
    "customers": _schema(
        ("customer_id", S), ("created_at", S), ("updated_at", S), ("first_order_date", S),
        ("last_order_date", S), ("gender", S), ("days_worn", S), ("unsubscribe_all", S),
        ("store_name", S), ("business_channel", S),
    ),
    "web_hits": _schema(
        ("hit_time", TS), ("received_at", TS), ("customer_id", S), ("event_category", S),
        ("event_action", S), ("event_label", S), ("page_path", S), ("source_medium", S),
        ("device_category", S),
    ),
    "web_sessions": _schema(
        ("date", I), ("customer_id", L), ("source_medium", S), ("device_category", S),
        ("session_seconds", D), ("pageviews", I),
    ),
    "mail_events": _schema(("customer_id", S), ("Date", S), ("store_name", S), ("status", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw export from ``folder`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the raw exports of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)
