"""Checks of the raw exports before a run, and the hand-over of finished tables as CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import PLAIN_NUMBER, parse_dmy_date, parse_int_date, parse_iso_date
from basketry.plans.clean import write_base_tables
from basketry.plans.sqltext import dmy_date, int_date, iso_date
from basketry.plans.workspace import workspace
from basketry.session import stage_folder
from basketry.sources.raw import RawTables
from basketry.sources.sinks import new_version, read_csv, write_csv

ISO_DATE_COLUMNS = {
    "products": ("created_at", "updated_at"),
    "customers": ("created_at", "updated_at", "first_order_date", "last_order_date"),
    "new_products": ("listed_on",),
    "txn_lines": ("order_date", "invoice_date", "shipment_date", "reminder_date"),
}
NUMBER_COLUMNS = {
    "products": ("pack_qty", "average_cost"),
    "txn_lines": ("global_line_total_exc_vat", "discount_percent"),
}
#: Columns that hold ids of another table, by that table.
ID_COLUMNS = {
    "products": (("txn_lines", "product_id"), ("new_products", "product_id"), ("web_hits", "event_label")),
    "customers": (
        ("txn_lines", "customer_id"), ("mail_events", "customer_id"), ("web_hits", "customer_id"),
        ("web_sessions", "customer_id"),
    ),
}
ID_OF = {"products": "product_id", "customers": "customer_id"}


def _format_checks() -> dict[str, list[tuple[str, str, Callable[[Column], Column]]]]:
    """Per table: (column, kind, test of its trimmed text)."""
    checks: dict[str, list] = {"mail_events": [("Date", "date", lambda t: parse_dmy_date(t).isNotNull())]}
    checks["web_sessions"] = [("date", "date", lambda t: parse_int_date(t).isNotNull())]
    for table, columns in ISO_DATE_COLUMNS.items():
        checks.setdefault(table, []).extend((c, "date", lambda t: parse_iso_date(t).isNotNull()) for c in columns)
    for table, columns in NUMBER_COLUMNS.items():
        checks.setdefault(table, []).extend((c, "number", lambda t: t.rlike(PLAIN_NUMBER)) for c in columns)
    return checks


def _check_formats(df: DataFrame, table: str, checks: list) -> DataFrame:
    """Count nulls and failing values of all checked columns in one pass over the table."""
    counts = [
        F.struct(
            F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(column).isNull()).alias("nulls"),
            F.count_if(F.col(column).isNotNull() & ~valid(F.trim(F.col(column).cast("string")))).alias("invalid"),
        )
        for column, kind, valid in checks
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.lit(table).alias("table_name"), F.inline("counts"))


def _check_ids(df: DataFrame, table: str, column: str, known: DataFrame) -> DataFrame:
    """Count ids that ``known`` lacks; rows are counted per id first, so a frequent id is one row in the join."""
    ids = df.groupBy(F.trim(F.col(column).cast("string")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    tagged = ids.join(known.withColumn("known", F.lit(True)), "id", "left")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    return tagged.agg(
        total(F.col("n")).alias("rows"),
        total(F.when(F.col("id").isNull(), F.col("n"))).alias("nulls"),
        total(F.when(F.col("id").isNotNull() & F.col("known").isNull(), F.col("n"))).alias("invalid"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("id").alias("kind"),
        "rows", "nulls", "invalid",
    )


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per checked column of the raw exports: rows, nulls and values that are no valid date, number or known id."""
    raw = RawTables(spark, folder)
    parts = [_check_formats(getattr(raw, table), table, checks) for table, checks in _format_checks().items()]
    for owner, columns in ID_COLUMNS.items():
        known = getattr(raw, owner).select(F.trim(ID_OF[owner]).alias("id")).distinct()
        parts += [_check_ids(getattr(raw, table), table, column, known) for table, column in columns]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _validation_sql() -> str:
    def count(table: str, column: str, kind: str, valid: str) -> str:
        return (
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, count(*) AS rows, "
            f"count(*) FILTER (WHERE v IS NULL) AS nulls, count(*) FILTER (WHERE v IS NOT NULL AND NOT ({valid})) AS invalid "
            f"FROM (SELECT trim(CAST(\"{column}\" AS VARCHAR)) AS v FROM {table})"
        )

    parts = [count("mail_events", "Date", "date", f"({dmy_date('v')}) IS NOT NULL")]
    parts.append(count("web_sessions", "date", "date", f"({int_date('v')}) IS NOT NULL"))
    parts += [count(t, c, "date", f"({iso_date('v')}) IS NOT NULL") for t, cs in ISO_DATE_COLUMNS.items() for c in cs]
    number = r"regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')"
    parts += [count(t, c, "number", number) for t, cs in NUMBER_COLUMNS.items() for c in cs]
    for owner, columns in ID_COLUMNS.items():
        known = f"v IN (SELECT trim({ID_OF[owner]}) FROM {owner})"
        parts += [count(t, c, "id", known) for t, c in columns]
    return " UNION ALL ".join(parts)


EXPORT_VALIDATION_SQL = _validation_sql()


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of each side, and rows found on one side only, repeats counted.

    Rows are matched by 128 bits of hashes, so only these are shuffled, not whole rows.
    """

    def prints(table: DataFrame, n_left: int, n_right: int) -> DataFrame:
        # A hash passes over nulls, so it also takes which values are null.
        values = [part for c in table.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
        hashes = [F.xxhash64(F.lit(i), *values).alias(f"_hash{i}") for i in range(2)]
        return table.select(*hashes, F.lit(n_left).alias("_left"), F.lit(n_right).alias("_right"))

    rows = prints(left, 1, 0).union(prints(right, 0, 1))
    counts = rows.groupBy("_hash0", "_hash1").agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    totals = {"rows_written": F.col("_left"), "rows_read": F.col("_right"), "differing": F.abs(F.col("_left") - F.col("_right"))}
    return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in totals.items()])


def run_csv_handover(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write the cleaned and the feature tables as CSV below ``output_folder`` and compare what reads back.

    Each run writes a new version of every table, which replaces the one before for readers.
    """
    ws = workspace(spark, input_folder)
    tables = write_base_tables(spark, input_folder, stage_folder(spark, f"handover-{new_version()}"))
    tables |= {"item_features": ws.item_features(), "customer_features": ws.customer_features()}
    version = new_version()
    report = None
    for name, table in tables.items():
        stored = read_csv(spark, write_csv(table, f"{output_folder.rstrip('/')}/{name}", version), table.schema)
        row = compare_tables(table, stored).select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def csv_handover(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV hand-over of ``folder``, written below the session's checkpoint folder."""
    return run_csv_handover(spark, folder, stage_folder(spark, "handover_csv"))
