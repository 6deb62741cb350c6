"""Order and customer aggregate queries over clean purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import aggregates as agg
from basketry.plans.sqltext import CLEAN_LINES_CTE, LABELS_CTE
from basketry.plans.workspace import workspace


def _label_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) IS NULL OR trim({c}) = '' THEN 'unknown' ELSE trim({c}) END"


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and customers, units and revenue per product over all clean lines."""
    return agg.product_popularity(workspace(spark, folder).lines())


PRODUCT_POPULARITY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT product_id, count(DISTINCT order_no) AS orders, count(DISTINCT customer_id) AS customers,
  CAST(sum(quantity) AS BIGINT) AS quantity, sum(line_total) AS revenue
FROM clean_lines GROUP BY product_id"""


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, first and last order date and purchase span per customer."""
    return agg.orders_per_customer(workspace(spark, folder).lines())


ORDERS_PER_CUSTOMER_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, count(DISTINCT order_no) AS orders, count(*) AS lines, min(order_date) AS first_order,
  max(order_date) AS last_order, CAST(max(order_date) - min(order_date) AS INTEGER) AS span_days
FROM clean_lines GROUP BY customer_id"""


def order_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the number of orders of each order type."""
    return agg.orders_by_label(workspace(spark, folder).lines(), "order_type")


ORDER_TYPE_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE},
o AS (SELECT customer_id, order_no, min({_label_sql('order_type')}) AS order_type FROM clean_lines GROUP BY ALL)
SELECT customer_id, order_type, count(*) AS orders FROM o GROUP BY ALL"""


def payment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the number of orders paid by each payment method."""
    return agg.orders_by_label(workspace(spark, folder).lines(), "payment_method")


PAYMENT_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE},
o AS (SELECT customer_id, order_no, min({_label_sql('payment_method')}) AS payment_method FROM clean_lines GROUP BY ALL)
SELECT customer_id, payment_method, count(*) AS orders FROM o GROUP BY ALL"""


def key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, value and mean discount per (customer, order, product)."""
    return agg.key_totals(workspace(spark, folder).lines())


KEY_TOTALS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, order_no, product_id, count(*) AS lines, sum(line_total) AS value,
  avg(discount_percent) AS mean_discount FROM clean_lines GROUP BY ALL"""


def row_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each (customer, order, date, product) occurs in clean lines."""
    return agg.row_frequency(workspace(spark, folder).lines())


ROW_FREQUENCY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, order_no, order_date, product_id, count(*) AS freq FROM clean_lines GROUP BY ALL"""


def attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per order in each category group, manufacturer and brand label."""
    ws = workspace(spark, folder)
    return agg.attribute_counts(ws.lines(), ws.raw.products)


ATTRIBUTE_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}, {LABELS_CTE},
j AS (SELECT l.customer_id, l.order_no, lb.category, lb.manufacturer, lb.brand
      FROM clean_lines l LEFT JOIN labels lb ON lb.product_id = l.product_id),
s AS (
  SELECT customer_id, order_no, 'category' AS attribute, coalesce(category, 'unk.category') AS label FROM j
  UNION ALL SELECT customer_id, order_no, 'manufacturer', coalesce(manufacturer, 'unk.manufacturer') FROM j
  UNION ALL SELECT customer_id, order_no, 'brand', coalesce(brand, 'unk.brand') FROM j
)
SELECT customer_id, order_no, attribute, label, count(*) AS lines FROM s GROUP BY ALL"""


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per order with the customer's overall order count."""
    return agg.order_summary(workspace(spark, folder).lines())


ORDER_SUMMARY_SQL = f"""WITH {CLEAN_LINES_CTE},
o AS (
  SELECT customer_id, order_no, min(order_date) AS order_date, count(*) AS lines,
    count(DISTINCT product_id) AS products, sum(line_total) AS value, avg(discount_percent) AS mean_discount,
    count(*) FILTER (WHERE is_lens) AS lens_lines,
    min({_label_sql('order_type')}) AS order_type, min({_label_sql('payment_method')}) AS payment_method
  FROM clean_lines GROUP BY ALL
),
c AS (SELECT customer_id, count(DISTINCT order_no) AS customer_orders FROM clean_lines GROUP BY ALL)
SELECT o.*, c.customer_orders FROM o JOIN c USING (customer_id)"""


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order-value quartiles and 95th percentile per category group."""
    ws = workspace(spark, folder)
    return agg.approx_value_quantiles(ws.lines(), ws.raw.products)


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive orders of a lens product by the same customer, to time reminder e-mails."""
    return agg.repeat_purchases(workspace(spark, folder).lines())


REPEAT_PURCHASE_INTERVAL_SQL = f"""WITH {CLEAN_LINES_CTE},
p AS (SELECT customer_id, product_id, order_no, min(order_date) AS order_date, max(reminder_date) AS reminder
      FROM clean_lines WHERE is_lens GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY order_date, order_no) AS n FROM p)
SELECT a.customer_id, a.product_id, a.order_no, a.order_date, b.order_date AS previous_date,
  CAST(a.order_date - b.order_date AS INTEGER) AS days, b.reminder AS reminder_date
FROM w a JOIN w b ON a.customer_id = b.customer_id AND a.product_id = b.product_id AND a.n = b.n + 1"""


def category_revenue_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and customers per category group, for trading reports."""
    ws = workspace(spark, folder)
    return agg.category_revenue_by_month(ws.lines(), ws.raw.products)


CATEGORY_REVENUE_MONTH_SQL = f"""WITH {CLEAN_LINES_CTE}, {LABELS_CTE}
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, coalesce(lb.category, 'cat.other') AS category,
  sum(l.line_total) AS revenue, count(DISTINCT l.order_no) AS orders, count(DISTINCT l.customer_id) AS customers
FROM clean_lines l LEFT JOIN labels lb ON lb.product_id = l.product_id GROUP BY ALL"""
