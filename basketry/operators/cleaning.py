"""Cleaning of the raw exports: junk removal, repeated loads, typing, restriction to
customers and products that have kept purchase lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import (
    norm_text,
    parse_dmy_date,
    parse_int_date,
    parse_iso_date,
    plain_number,
)
from basketry.operators.joins import broadcast_if_small

# Order numbers the shop system uses for test and placeholder orders (plus the empty text).
JUNK_ORDER_NOS = (
    "", "5", "10", "15", "20", "30", "35", "40", "45", "50", "55", "60", "65", "70", "75",
    "80", "85", "90", "95", "100", "105", "110", "115", "120", "130", "135", "140", "145",
    "150", "155", "160", "165", "170", "175", "180",
)
# Customer ids that stand for "no customer".
JUNK_CUSTOMER_IDS = ("NULL", "", "-1")
# Product ids that are not products (placeholders and mis-keyed values).
JUNK_PRODUCT_IDS = ("NULL", "", "GB", "Seoul", "23.2758")
# Raw categories (normalised) whose orders are removed whole by exclude_orders.
EXCLUDED_ORDER_CATEGORIES = ("twoweeklies", "monthlies")

JUNK_RULES = ("order_no", "customer_id", "order_date", "product_id")

LINE_COLUMNS = (
    "order_no", "line_no", "customer_id", "product_id", "store_name", "order_date",
    "invoice_date", "shipment_date", "reminder_date", "quantity", "line_total",
    "discount_percent", "order_type", "payment_method", "is_lens", "loaded_at",
)


def junk_reason(raw: DataFrame) -> Column:
    """The first junk rule a raw line fails, or null for a good line."""
    order_no = F.trim("order_no")
    cust = F.trim("customer_id")
    prod = F.trim("product_id")
    return (
        F.when(order_no.isNull() | order_no.isin(*JUNK_ORDER_NOS), F.lit("order_no"))
        .when(cust.isNull() | cust.isin(*JUNK_CUSTOMER_IDS), F.lit("customer_id"))
        .when(parse_iso_date("order_date").isNull(), F.lit("order_date"))
        .when(prod.isNull() | prod.isin(*JUNK_PRODUCT_IDS), F.lit("product_id"))
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines typed into the clean line layout (no rows removed)."""
    return raw.select(
        F.trim("order_no").alias("order_no"),
        F.col("line_no").cast("int").alias("line_no"),
        F.trim("customer_id").alias("customer_id"),
        F.trim("product_id").alias("product_id"),
        "store_name",
        parse_iso_date("order_date").alias("order_date"),
        parse_iso_date("invoice_date").alias("invoice_date"),
        parse_iso_date("shipment_date").alias("shipment_date"),
        parse_iso_date("reminder_date").alias("reminder_date"),
        F.col("quantity").cast("int").alias("quantity"),
        plain_number("global_line_total_exc_vat").alias("line_total"),
        plain_number("discount_percent").alias("discount_percent"),
        "order_type",
        "payment_method",
        (F.col("is_lens") == "1").alias("is_lens"),
        "loaded_at",
    )


def latest_per_line(typed: DataFrame) -> DataFrame:
    """Keep one row per (order_no, line_no): the one loaded last.

    The rows are clustered by ``order_no`` in one exchange, which serves the aggregate
    on the key (max of a struct led by ``loaded_at``) and order-level steps downstream.
    """
    rest = [c for c in LINE_COLUMNS if c not in ("order_no", "line_no", "loaded_at")]
    best = F.max(F.struct("loaded_at", *rest)).alias("_best")
    return (
        typed.repartition("order_no")
        .groupBy("order_no", "line_no")
        .agg(best)
        .select("order_no", "line_no", *[F.col(f"_best.{c}").alias(c) for c in rest], "_best.loaded_at")
        .select(*LINE_COLUMNS)
    )


def clean_transactions(raw_lines: DataFrame) -> DataFrame:
    """Clean, typed, de-duplicated purchase lines, one per (order_no, line_no)."""
    good = raw_lines.where(junk_reason(raw_lines).isNull())
    return latest_per_line(typed_lines(good))


def junk_counts(raw_lines: DataFrame) -> DataFrame:
    """Rows removed per cleaning rule, plus 'superseded' repeated loads; one row per rule."""
    tagged = raw_lines.select(junk_reason(raw_lines).alias("rule"), F.trim("order_no").alias("o"), "line_no")
    good = tagged.where(F.col("rule").isNull())
    superseded = good.groupBy("o", "line_no").agg((F.count(F.lit(1)) - 1).alias("rows")).select(
        F.lit("superseded").alias("rule"), "rows"
    )
    junk = tagged.where(F.col("rule").isNotNull()).select("rule", F.lit(1).alias("rows"))
    counted = junk.unionByName(superseded).groupBy("rule").agg(F.sum("rows").cast("long").alias("rows"))
    spark = raw_lines.sparkSession
    rules = spark.createDataFrame([(r,) for r in (*JUNK_RULES, "superseded")], "rule string")
    return rules.join(counted, "rule", "left").select("rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def product_categories(products: DataFrame) -> DataFrame:
    """product_id with the raw category normalised (lower case, no punctuation or spaces)."""
    return products.select("product_id", norm_text("category").alias("norm_category"))


def exclude_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Drop every order that has a two-weekly or monthly lens line; keep all other lines.

    The product side is the small product master, joined by broadcast; the
    order-level flag is a window over ``order_no``, which the clean lines are
    already clustered by, so the step adds no shuffle of the line table.
    """
    flagged_products = product_categories(products).where(
        F.col("norm_category").isin(*EXCLUDED_ORDER_CATEGORIES)
    ).select("product_id", F.lit(True).alias("_excluded_product"))
    joined = lines.join(broadcast_if_small(flagged_products), "product_id", "left")
    by_order = Window.partitionBy("order_no")
    flagged = joined.withColumn(
        "_excluded_order", F.max(F.coalesce("_excluded_product", F.lit(False))).over(by_order)
    )
    return flagged.where(~F.col("_excluded_order")).select(
        "order_no", "line_no", "customer_id", "product_id", "order_date"
    )


def clean_products(products: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Typed product master restricted to products that appear in kept lines."""
    sold = kept_lines.select("product_id").distinct()
    return products.join(sold, "product_id", "left_semi").select(
        "product_id", "name", "category", "type", "brand", "manufacturer",
        plain_number("pack_qty").alias("pack_qty"),
        "daysperlens", "product_lifecycle",
        F.col("telesales_only").cast("int").alias("telesales_only"),
        F.col("promotional_product").cast("int").alias("promotional_product"),
        plain_number("average_cost").alias("average_cost"),
        parse_iso_date("created_at").alias("created_at"),
        parse_iso_date("updated_at").alias("updated_at"),
    )


def latest_profiles(customers: DataFrame) -> DataFrame:
    """One typed profile per customer_id: the version with the greatest updated_at."""
    rest = ["created_at", "first_order_date", "last_order_date", "gender", "days_worn",
            "unsubscribe_all", "store_name", "business_channel"]
    best = F.max(F.struct(parse_iso_date("updated_at").alias("u"), F.col("updated_at").alias("ut"), *rest))
    picked = customers.groupBy("customer_id").agg(best.alias("b"))
    return picked.select(
        "customer_id",
        parse_iso_date("b.created_at").alias("created_at"),
        F.col("b.u").alias("updated_at"),
        parse_iso_date("b.first_order_date").alias("first_order_date"),
        parse_iso_date("b.last_order_date").alias("last_order_date"),
        *[F.col(f"b.{c}").alias(c) for c in ("gender", "days_worn", "unsubscribe_all", "store_name", "business_channel")],
    )


def buying_customers(kept_lines: DataFrame) -> DataFrame:
    return kept_lines.select("customer_id").distinct()


def clean_customers(customers: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Latest profile of every customer who has kept purchase lines."""
    return latest_profiles(customers.join(buying_customers(kept_lines), "customer_id", "left_semi"))


def clean_mail_events(mail: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """E-mail events of buying customers with the dd/MM/yyyy day parsed; repeats kept."""
    return mail.join(buying_customers(kept_lines), "customer_id", "left_semi").select(
        "customer_id", parse_dmy_date("Date").alias("event_date"), "status"
    )


def clean_web_sessions(sessions: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Session report rows of buying customers, the yyyyMMdd int turned into a date."""
    keyed = sessions.withColumn("customer_id", F.col("customer_id").cast("string"))
    return keyed.join(buying_customers(kept_lines), "customer_id", "left_semi").select(
        "customer_id",
        parse_int_date("date").alias("session_date"),
        "source_medium", "device_category", "session_seconds", "pageviews",
    )


def clean_web_hits(hits: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Distinct logged-in web events of buying customers, category lower-cased and trimmed."""
    return (
        hits.where(F.col("customer_id").isNotNull())
        .join(buying_customers(kept_lines), "customer_id", "left_semi")
        .distinct()
        .select(
            "customer_id", "hit_time", "received_at",
            F.to_date("hit_time").alias("event_date"),
            F.lower(F.trim("event_category")).alias("event_category"),
            "event_action", "event_label", "page_path", "source_medium", "device_category",
        )
    )
