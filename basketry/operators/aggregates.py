"""Order and customer aggregates over clean purchase lines.

All are hash aggregates with map-side partial aggregation. Per-customer
results that must be attached to per-order rows are computed as their own
aggregate and joined back; the orders of customers with very many of them stay
where they are (``joins.join_facts``), which a window over the customer could not do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators import attributes as attr
from basketry.operators.joins import broadcast_if_small, heavy_keys, join_facts


def order_label(c: str) -> Column:
    """Trimmed text; null or empty gives 'unknown'."""
    t = F.trim(F.col(c))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def product_popularity(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.countDistinct("order_no").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_total").alias("revenue"),
    )


def orders_per_customer(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_no").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ).withColumn("span_days", F.datediff("last_order", "first_order").cast("int"))


def orders_by_label(lines: DataFrame, column: str) -> DataFrame:
    """Per customer, number of orders per label of ``column`` (an order's label is its smallest)."""
    per_order = lines.groupBy("customer_id", "order_no").agg(F.min(order_label(column)).alias(column))
    return per_order.groupBy("customer_id", column).agg(F.count(F.lit(1)).alias("orders"))


def key_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "order_no", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("value"),
        F.avg("discount_percent").alias("mean_discount"),
    )


def row_frequency(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "order_no", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("freq")
    )


def attribute_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per (customer, order, attribute, label) for category group, manufacturer and brand."""
    labels = products.select(
        "product_id",
        attr.category_group().alias("category"),
        attr.manufacturer_label().alias("manufacturer"),
        attr.brand_label().alias("brand"),
    )
    joined = lines.select("customer_id", "order_no", "product_id").join(
        broadcast_if_small(labels), "product_id", "left"
    )
    names = ("category", "manufacturer", "brand")
    stacked = joined.select(
        "customer_id", "order_no",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit(f"unk.{a}")).alias("label"))
            for a in names
        ])).alias("a"),
    )
    return stacked.groupBy("customer_id", "order_no", "a.attribute", "a.label").agg(F.count(F.lit(1)).alias("lines"))


def order_summary(lines: DataFrame) -> DataFrame:
    orders = lines.groupBy("customer_id", "order_no").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("product_id").alias("products"),
        F.sum("line_total").alias("value"),
        F.avg("discount_percent").alias("mean_discount"),
        F.count_if("is_lens").alias("lens_lines"),
        F.min(order_label("order_type")).alias("order_type"),
        F.min(order_label("payment_method")).alias("payment_method"),
    )
    per_customer = lines.groupBy("customer_id").agg(F.countDistinct("order_no").alias("customer_orders"))
    return join_facts(orders, per_customer, "customer_id", heavy_keys(lines, "customer_id"))


def order_values_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(category group, value) per order; the group is that of the product on the lowest line."""
    first_product = F.min(F.struct("line_no", "product_id")).alias("first")
    orders = lines.groupBy("customer_id", "order_no").agg(F.sum("line_total").alias("value"), first_product)
    cats = broadcast_if_small(products.select("product_id", attr.category_group().alias("category")))
    return (
        orders.select("value", F.col("first.product_id").alias("product_id"))
        .join(cats, "product_id", "left")
        .select(F.coalesce("category", F.lit("cat.other")).alias("category"), "value")
    )


def approx_value_quantiles(lines: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per category group.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank error about
    1/accuracy), so a category holding most orders costs no more than others.
    """
    values = order_values_by_category(lines, products)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.95], accuracy)
    return values.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "category", "orders",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), F.col("q")[3].alias("q95"),
    )


def repeat_purchases(lines: DataFrame) -> DataFrame:
    """Each purchase of a lens product by a customer who bought it before, with the days since then.

    A purchase is one order, dated by the earliest of its lines; ``reminder_date`` is
    the latest reminder on the lines of the purchase before.
    """
    key = ["customer_id", "product_id"]
    purchases = lines.where("is_lens").groupBy(*key, "order_no").agg(
        F.min("order_date").alias("order_date"), F.max("reminder_date").alias("reminder")
    )
    order = Window.partitionBy(*key).orderBy("order_date", "order_no")
    before = F.lag(F.struct("order_date", "reminder")).over(order)
    return purchases.withColumn("before", before).where("before is not null").select(
        *key, "order_no", "order_date",
        F.col("before.order_date").alias("previous_date"),
        F.datediff("order_date", "before.order_date").alias("days"),
        F.col("before.reminder").alias("reminder_date"),
    )


def category_revenue_by_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers of each category group and calendar month."""
    groups = broadcast_if_small(products.select("product_id", attr.category_group().alias("category")))
    labelled = lines.join(groups, "product_id", "left").select(
        F.trunc("order_date", "month").alias("month"), F.coalesce("category", F.lit("cat.other")).alias("category"),
        "line_total", "order_no", "customer_id",
    )
    return labelled.groupBy("month", "category").agg(
        F.sum("line_total").alias("revenue"),
        F.countDistinct("order_no").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
    )
