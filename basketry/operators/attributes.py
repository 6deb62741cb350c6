"""Product attribute labels: normalised text, category groups, flags, composites,
the long (product, grouping, item) table behind all similarity work, brand lookup
and cost buckets. Products are a small fixed dimension; all steps are projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import norm_text, plain_number
from basketry.operators.joins import broadcast_if_small

# Normalised raw category -> category group. Any other value (null included) is 'other'.
CATEGORY_GROUPS = {
    "dailies": ("dailies", "dailydisposables"),
    "nondailies": ("twoweeklies", "monthlies", "monthlylenses", "toricmonthlies", "extendedwear"),
    "solution": ("solutions", "multipurposesolution", "peroxidesolution", "saline", "travelpacks"),
    "eye_care": ("eyedrops", "eyecare", "lenscases", "eyevitamins", "dryeye"),
}
CATEGORY_LABELS = ("cat.dailies", "cat.nondailies", "cat.solution", "cat.eye_care", "cat.other")
# Days-per-lens values kept as their own group; everything else is 'other'.
DAYS_GROUPS = ("1", "14", "30")

# The twelve composite attributes: output column -> the labels joined with '_', in order.
COMPOSITES = (
    ("category_lens", ("category", "lens")),
    ("category_brand", ("category", "brand")),
    ("category_manufacturer", ("category", "manufacturer")),
    ("lens_brand", ("lens", "brand")),
    ("lens_manufacturer", ("lens", "manufacturer")),
    ("lens_subcategory", ("lens", "subcategory")),
    ("subcategory_brand", ("subcategory", "brand")),
    ("subcategory_manufacturer", ("subcategory", "manufacturer")),
    ("category_lens_manufacturer", ("category", "lens", "manufacturer")),
    ("subcategory_lens_manufacturer", ("subcategory", "lens", "manufacturer")),
    ("brand_manufacturer", ("brand", "manufacturer")),
    ("lens_brand_manufacturer", ("lens", "brand", "manufacturer")),
)
BASE_GROUPINGS = ("product", "subcategory", "category", "lens", "brand", "manufacturer")
# The 18 collaborative-filtering groupings, in their fixed order.
GROUPINGS = BASE_GROUPINGS + tuple(name for name, _ in COMPOSITES)

# Average-cost bucket breaks: bucket k holds [break k, break k+1).
COST_BREAKS = (0, 0.5, 1, 1.5, 2, 2.5, 5, 10, 15, 20, 25)


def _prefixed(prefix: str, value: Column, unknown: str = "unk") -> Column:
    return F.when(value.isNull(), F.lit(f"{prefix}.{unknown}")).otherwise(F.concat(F.lit(prefix + "."), value))


def brand_label(c="brand") -> Column:
    return _prefixed("brand", norm_text(c))


def manufacturer_label(c="manufacturer") -> Column:
    return _prefixed("manu", norm_text(c))


def subcategory_label(c="category") -> Column:
    return _prefixed("subcat", norm_text(c))


def lens_label(c="type") -> Column:
    t = norm_text(c)
    return F.when(t.isNull(), F.lit("lens.unk")).when(t == "", F.lit("lens.nonLens")).otherwise(F.concat(F.lit("lens."), t))


def lifecycle_label(c="product_lifecycle") -> Column:
    v = F.col(c)
    return F.when(v.isNull() | v.isin("NULL", ""), F.lit("lifecycle.unk")).otherwise(F.concat(F.lit("lifecycle."), v))


def category_group(c="category") -> Column:
    n = norm_text(c)
    expr = None
    for group, members in CATEGORY_GROUPS.items():
        cond = n.isin(*members)
        expr = F.when(cond, F.lit(f"cat.{group}")) if expr is None else expr.when(cond, F.lit(f"cat.{group}"))
    return expr.otherwise(F.lit("cat.other"))


def days_group(c="daysperlens") -> Column:
    t = F.trim(F.col(c))
    return F.when(t.isin(*DAYS_GROUPS), t).otherwise(F.lit("other"))


def tele_promo_label(tele="telesales_only", promo="promotional_product") -> Column:
    t, p = F.col(tele), F.col(promo)
    return (
        F.when((t == 0) & (p == 1), F.lit("nontele.promo"))
        .when((t == 1) & (p == 0), F.lit("tele.nonpromo"))
        .when((t == 1) & (p == 1), F.lit("tele.promo"))
        .when((t == 0) & (p == 0), F.lit("nontele.nonpromo"))
        .otherwise(F.lit("unk"))
    )


def normalize_attributes(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        brand_label().alias("brand"),
        manufacturer_label().alias("manufacturer"),
        subcategory_label().alias("subcategory"),
        lens_label().alias("lens"),
        lifecycle_label().alias("lifecycle"),
    )


def category_groups(products: DataFrame) -> DataFrame:
    return products.select("product_id", category_group().alias("category"), days_group().alias("days"))


def tele_promo(products: DataFrame) -> DataFrame:
    return products.select("product_id", tele_promo_label().alias("tele_promo"))


def product_labels(products: DataFrame) -> DataFrame:
    """All single labels of a product plus the twelve composites, one row per product."""
    base = products.select(
        "product_id",
        category_group().alias("category"),
        days_group().alias("days"),
        subcategory_label().alias("subcategory"),
        lens_label().alias("lens"),
        brand_label().alias("brand"),
        manufacturer_label().alias("manufacturer"),
        lifecycle_label().alias("lifecycle"),
        tele_promo_label().alias("tele_promo"),
    )
    return base.select("*", *[F.concat_ws("_", *parts).alias(name) for name, parts in COMPOSITES])


def composite_attrs(products: DataFrame) -> DataFrame:
    return product_labels(products).select("product_id", *[name for name, _ in COMPOSITES])


def item_attributes_long(products: DataFrame) -> DataFrame:
    """One row per (product, grouping): the product's item value in each of the 18 groupings."""
    labels = product_labels(products).withColumn("product", F.col("product_id"))
    stacked = labels.select(
        "product_id",
        F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("item")) for g in GROUPINGS])).alias("a"),
    )
    return stacked.select("product_id", "a.grouping", "a.item")


def brand_lookup_join(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the curated brand by exact product name; several brands for a name -> smallest."""
    per_name = lookup.groupBy("name").agg(F.min("mod_brand").alias("mod_brand"))
    return products.join(broadcast_if_small(per_name), "name", "left").select("product_id", "name", "mod_brand")


def _fmt(b: float) -> str:
    return f"{b:g}"


def cost_bucket(cost: Column) -> tuple[Column, Column]:
    bucket = F.when(cost < COST_BREAKS[0], F.lit(0))
    label = F.when(cost < COST_BREAKS[0], F.lit(f"cost.lt{_fmt(COST_BREAKS[0])}"))
    for k in range(1, len(COST_BREAKS)):
        lo, hi = COST_BREAKS[k - 1], COST_BREAKS[k]
        cond = (cost >= lo) & (cost < hi)
        bucket = bucket.when(cond, F.lit(k))
        label = label.when(cond, F.lit(f"cost.{_fmt(lo)}-{_fmt(hi)}"))
    top = len(COST_BREAKS)
    return bucket.otherwise(F.lit(top)), label.otherwise(F.lit(f"cost.ge{_fmt(COST_BREAKS[-1])}"))


def cost_buckets(products: DataFrame) -> DataFrame:
    cost = plain_number("average_cost")
    bucket, label = cost_bucket(cost)
    return products.select("product_id", cost.alias("cost"), bucket.cast("int").alias("bucket"), label.alias("bucket_label"))
