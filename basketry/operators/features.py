"""Item and customer feature tables, one-hot indicators and constant-column removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import python_safe_name
from basketry.operators import attributes as attr

# Customer answer recodes: raw text -> label.
GENDER_LABELS = ("genderFemale", "genderMale", "genderUnk")
OPT_OUT_LABELS = ("optOutAllMarketingYes", "optOutAllMarketingNo")
DAYS_WORN_LABELS = (
    "durationDaysWorn7", "durationDaysWorn4to6", "durationDaysWorn1to3", "durationDaysWornZero", "durationDaysWornUnk",
)
DAYS_WORN_4TO6 = ("4 days in a week", "5 days in a week", "6 days in a week")
DAYS_WORN_1TO3 = ("1 day in a week", "2 days in a week", "3 days in a week")
DAYS_WORN_ZERO = ("0", "No", "I don't wear lenses", "Yes", "N/A", "NULL")

ITEM_LABEL_COLUMNS = ("manufacturer", "category", "subcategory", "lens", "lifecycle", "brand", "tele_promo")


def gender_label(c: str = "gender") -> Column:
    g = F.lower(F.trim(F.col(c)))
    return F.when(g == "female", F.lit("genderFemale")).when(g == "male", F.lit("genderMale")).otherwise(F.lit("genderUnk"))


def opt_out_label(c: str = "unsubscribe_all") -> Column:
    u = F.lower(F.trim(F.col(c)))
    return F.when(u.isin("yes", "1"), F.lit("optOutAllMarketingYes")).otherwise(F.lit("optOutAllMarketingNo"))


def days_worn_label(c: str = "days_worn") -> Column:
    d = F.col(c)
    return (
        F.when(d == "7 days in a week", F.lit("durationDaysWorn7"))
        .when(d.isin(*DAYS_WORN_4TO6), F.lit("durationDaysWorn4to6"))
        .when(d.isin(*DAYS_WORN_1TO3), F.lit("durationDaysWorn1to3"))
        .when(d.isin(*DAYS_WORN_ZERO), F.lit("durationDaysWornZero"))
        .otherwise(F.lit("durationDaysWornUnk"))
    )


def date_parts(prefix: str, c: str) -> list[Column]:
    d = F.col(c)
    return [
        F.year(d).alias(f"{prefix}_year"),
        F.month(d).alias(f"{prefix}_month"),
        F.dayofmonth(d).alias(f"{prefix}_day"),
        F.dayofweek(d).alias(f"{prefix}_weekday"),
        F.dayofyear(d).alias(f"{prefix}_yearday"),
    ]


def customer_date_parts(clean_customers: DataFrame) -> DataFrame:
    return clean_customers.select(
        "customer_id",
        *date_parts("first", "first_order_date"),
        *date_parts("last", "last_order_date"),
        F.datediff("last_order_date", "first_order_date").cast("int").alias("tenure"),
    )


def varying_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns holding at least two distinct values, a null counting as one value.

    One aggregation pass with min, max and null counts per column (no
    per-column distinct counting); only the small one-row summary reaches the
    driver.
    """
    if not columns:
        return []
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"), F.count(c).alias(f"nn{i}")]
    summary = df.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    keep = []
    for i, c in enumerate(columns):
        mn, mx, nn = summary[f"mn{i}"], summary[f"mx{i}"], summary[f"nn{i}"]
        if (nn > 0 and mn != mx) or (0 < nn < summary["n"]):
            keep.append(c)
    return keep


def drop_constant_columns(df: DataFrame, always_keep: Sequence[str] = ()) -> DataFrame:
    candidates = [c for c in df.columns if c not in always_keep]
    keep = set(varying_columns(df, candidates))
    return df.select(*[c for c in df.columns if c in always_keep or c in keep])


def one_hot(labels: Sequence[tuple[str, Sequence[str]]], taken: Sequence[str] = ()) -> list[Column]:
    """0/1 int columns, one per (label column, label value), named by the safe label.

    A safe label equal to an existing column name (``taken``), such as
    'tele.promo' next to the 'tele_promo' label column, gets the suffix '_ind'.
    """
    by_name: dict[str, list[Column]] = {}
    for column, values in labels:
        for v in values:
            name = python_safe_name(v)
            if name in taken:
                name = f"{name}_ind"
            by_name.setdefault(name, []).append(F.col(column) == F.lit(v))
    cols = []
    for name, tests in by_name.items():
        hit = tests[0]
        for t in tests[1:]:
            hit = hit | t
        cols.append(F.coalesce(hit, F.lit(False)).cast("int").alias(name))
    return cols


def customer_features(clean_customers: DataFrame) -> DataFrame:
    labelled = clean_customers.select(
        "customer_id",
        gender_label().alias("gender"),
        opt_out_label().alias("opt_out"),
        days_worn_label().alias("days_worn"),
        *date_parts("first", "first_order_date"),
        *date_parts("last", "last_order_date"),
        F.datediff("last_order_date", "first_order_date").cast("int").alias("tenure"),
    )
    wide = labelled.select(
        "*",
        *one_hot(
            [("gender", GENDER_LABELS), ("opt_out", OPT_OUT_LABELS), ("days_worn", DAYS_WORN_LABELS)],
            taken=labelled.columns,
        ),
    )
    return drop_constant_columns(wide, always_keep=("customer_id", "gender", "opt_out", "days_worn", "tenure"))


def item_feature_base(clean_products: DataFrame) -> DataFrame:
    labels = attr.product_labels(clean_products)
    pack = clean_products.select("product_id", "pack_qty")
    return labels.join(pack, "product_id").select(
        "product_id", *ITEM_LABEL_COLUMNS, "pack_qty", *[name for name, _ in attr.COMPOSITES]
    )


def item_features(clean_products: DataFrame) -> DataFrame:
    """Labels, pack quantity, composites and one-hot label indicators per product.

    The label values come from the product dimension (bounded by the number of
    products), so collecting them to name the indicator columns is cheap.
    """
    base = item_feature_base(clean_products)
    distinct = base.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in ITEM_LABEL_COLUMNS])).alias("a")
    ).select("a.k", "a.v").where(F.col("v").isNotNull()).distinct().collect()
    values: dict[str, list[str]] = {c: [] for c in ITEM_LABEL_COLUMNS}
    for row in distinct:
        values[row["k"]].append(row["v"])
    spec = [(c, sorted(values[c])) for c in ITEM_LABEL_COLUMNS]
    wide = base.select("*", *one_hot(spec, taken=base.columns))
    return drop_constant_columns(
        wide, always_keep=("product_id", "manufacturer", "category", "subcategory", "lens", "brand", "pack_qty")
    )
