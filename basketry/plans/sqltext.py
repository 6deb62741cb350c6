"""Reference SQL text shared by several queries' DuckDB checks.

Each query module states its own reference SQL beside the query; the common
table expressions below (cleaned lines, kept lines, product labels) are the
building blocks those statements start from. They are written in DuckDB's
dialect over views named after the raw tables.
"""

from __future__ import annotations

from basketry.operators.attributes import CATEGORY_GROUPS, COMPOSITES, DAYS_GROUPS, GROUPINGS
from basketry.operators.cleaning import (
    EXCLUDED_ORDER_CATEGORIES,
    JUNK_CUSTOMER_IDS,
    JUNK_ORDER_NOS,
    JUNK_PRODUCT_IDS,
)


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def iso_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def dmy_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def int_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def plain_number(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN CAST(trim({c}) AS DOUBLE) ELSE 0.0 END"
    )


def norm(c: str) -> str:
    return f"regexp_replace(lower({c}), '[[:punct:][:space:]]+', '', 'g')"


JUNK_RULE_SQL = f"""CASE
  WHEN trim(order_no) IS NULL OR trim(order_no) IN ({_in_list(JUNK_ORDER_NOS)}) THEN 'order_no'
  WHEN trim(customer_id) IS NULL OR trim(customer_id) IN ({_in_list(JUNK_CUSTOMER_IDS)}) THEN 'customer_id'
  WHEN ({iso_date('order_date')}) IS NULL THEN 'order_date'
  WHEN trim(product_id) IS NULL OR trim(product_id) IN ({_in_list(JUNK_PRODUCT_IDS)}) THEN 'product_id'
END"""

CLEAN_LINES_CTE = f"""
tagged_lines AS (SELECT *, {JUNK_RULE_SQL} AS rule FROM txn_lines),
typed_lines AS (
  SELECT trim(order_no) AS order_no, line_no, trim(customer_id) AS customer_id,
         trim(product_id) AS product_id, store_name,
         {iso_date('order_date')} AS order_date, {iso_date('invoice_date')} AS invoice_date,
         {iso_date('shipment_date')} AS shipment_date, {iso_date('reminder_date')} AS reminder_date,
         quantity, {plain_number('global_line_total_exc_vat')} AS line_total,
         {plain_number('discount_percent')} AS discount_percent,
         order_type, payment_method, is_lens = '1' AS is_lens, loaded_at
  FROM tagged_lines WHERE rule IS NULL
),
clean_lines AS (
  SELECT * FROM typed_lines
  QUALIFY row_number() OVER (PARTITION BY order_no, line_no ORDER BY loaded_at DESC,
      customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_name DESC NULLS LAST,
      order_date DESC NULLS LAST, invoice_date DESC NULLS LAST, shipment_date DESC NULLS LAST,
      reminder_date DESC NULLS LAST, quantity DESC NULLS LAST, line_total DESC NULLS LAST,
      discount_percent DESC NULLS LAST, order_type DESC NULLS LAST, payment_method DESC NULLS LAST,
      is_lens DESC NULLS LAST) = 1
)"""

KEPT_LINES_CTE = CLEAN_LINES_CTE + f""",
excluded_orders AS (
  SELECT DISTINCT l.order_no FROM clean_lines l JOIN products p ON p.product_id = l.product_id
  WHERE {norm('p.category')} IN ({_in_list(EXCLUDED_ORDER_CATEGORIES)})
),
kept_lines AS (
  SELECT order_no, line_no, customer_id, product_id, order_date FROM clean_lines
  WHERE order_no NOT IN (SELECT order_no FROM excluded_orders)
)"""


def _category_case(c: str) -> str:
    whens = " ".join(
        f"WHEN {norm(c)} IN ({_in_list(members)}) THEN 'cat.{group}'" for group, members in CATEGORY_GROUPS.items()
    )
    return f"CASE {whens} ELSE 'cat.other' END"


def _prefixed(prefix: str, c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '{prefix}.unk' ELSE '{prefix}.' || {norm(c)} END"


LABELS_CTE = f"""
labels AS (
  SELECT product_id,
    {_category_case('category')} AS category,
    CASE WHEN trim(daysperlens) IN ({_in_list(DAYS_GROUPS)}) THEN trim(daysperlens) ELSE 'other' END AS days,
    {_prefixed('subcat', 'category')} AS subcategory,
    CASE WHEN type IS NULL THEN 'lens.unk' WHEN {norm('type')} = '' THEN 'lens.nonLens'
         ELSE 'lens.' || {norm('type')} END AS lens,
    {_prefixed('brand', 'brand')} AS brand,
    {_prefixed('manu', 'manufacturer')} AS manufacturer,
    CASE WHEN product_lifecycle IS NULL OR product_lifecycle IN ('NULL', '') THEN 'lifecycle.unk'
         ELSE 'lifecycle.' || product_lifecycle END AS lifecycle,
    CASE WHEN telesales_only = 0 AND promotional_product = 1 THEN 'nontele.promo'
         WHEN telesales_only = 1 AND promotional_product = 0 THEN 'tele.nonpromo'
         WHEN telesales_only = 1 AND promotional_product = 1 THEN 'tele.promo'
         WHEN telesales_only = 0 AND promotional_product = 0 THEN 'nontele.nonpromo'
         ELSE 'unk' END AS tele_promo
  FROM products
),
full_labels AS (
  SELECT *, product_id AS product,
    {", ".join(" || '_' || ".join(parts) + f" AS {name}" for name, parts in COMPOSITES)}
  FROM labels
),
item_long AS (
  {" UNION ALL ".join(f"SELECT product_id, '{g}' AS grouping, {g} AS item FROM full_labels" for g in GROUPINGS)}
)"""
