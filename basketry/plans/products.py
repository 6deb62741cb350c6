"""Product label queries: normalised attributes, category groups, flags, composites,
the long grouping table, brand lookup and cost buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import attributes as attr
from basketry.plans.sqltext import LABELS_CTE, plain_number
from basketry.plans.workspace import workspace


def normalize_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Stable brand, manufacturer, subcategory, lens and lifecycle labels per product."""
    return attr.normalize_attributes(workspace(spark, folder).raw.products)


NORMALIZE_ATTRIBUTES_SQL = f"WITH {LABELS_CTE} SELECT product_id, brand, manufacturer, subcategory, lens, lifecycle FROM labels"


def category_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The five category groups and four days-per-lens groups per product."""
    return attr.category_groups(workspace(spark, folder).raw.products)


CATEGORY_GROUPS_SQL = f"WITH {LABELS_CTE} SELECT product_id, category, days FROM labels"


def tele_promo(spark: SparkSession, folder: str) -> DataFrame:
    """Telesales-only / promotional label per product."""
    return attr.tele_promo(workspace(spark, folder).raw.products)


TELE_PROMO_SQL = f"WITH {LABELS_CTE} SELECT product_id, tele_promo FROM labels"


def composite_attrs(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve composite labels per product."""
    return attr.composite_attrs(workspace(spark, folder).raw.products)


COMPOSITE_ATTRS_SQL = (
    f"WITH {LABELS_CTE} SELECT product_id, "
    + ", ".join(name for name, _ in attr.COMPOSITES)
    + " FROM full_labels"
)


def item_attributes_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's item value in each of the 18 groupings."""
    return workspace(spark, folder).item_long()


ITEM_ATTRIBUTES_LONG_SQL = f"WITH {LABELS_CTE} SELECT product_id, grouping, item FROM item_long"


def brand_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Curated brand from the lookup sheet attached by exact product name."""
    raw = workspace(spark, folder).raw
    return attr.brand_lookup_join(raw.products, raw.brand_lookup)


BRAND_LOOKUP_JOIN_SQL = """
SELECT p.product_id, p.name, b.mod_brand FROM products p
LEFT JOIN (SELECT name, min(mod_brand) AS mod_brand FROM brand_lookup GROUP BY name) b ON b.name = p.name"""


def cost_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Average cost in ten fixed price buckets (plus the two outer ones)."""
    return attr.cost_buckets(workspace(spark, folder).raw.products)


def _bucket_sql() -> str:
    b = attr.COST_BREAKS
    fmt = attr._fmt
    whens = [f"WHEN cost < {b[0]} THEN 0"] + [
        f"WHEN cost >= {b[k - 1]} AND cost < {b[k]} THEN {k}" for k in range(1, len(b))
    ]
    labels = [f"WHEN cost < {b[0]} THEN 'cost.lt{fmt(b[0])}'"] + [
        f"WHEN cost >= {b[k - 1]} AND cost < {b[k]} THEN 'cost.{fmt(b[k - 1])}-{fmt(b[k])}'" for k in range(1, len(b))
    ]
    return (
        f"SELECT product_id, cost, CAST(CASE {' '.join(whens)} ELSE {len(b)} END AS INTEGER) AS bucket, "
        f"CASE {' '.join(labels)} ELSE 'cost.ge{fmt(b[-1])}' END AS bucket_label "
        f"FROM (SELECT product_id, {plain_number('average_cost')} AS cost FROM products)"
    )


COST_BUCKETS_SQL = _bucket_sql()
