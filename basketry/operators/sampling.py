"""Modelling-data construction: new-product buyers, the seeded customer sample,
positive rows, negative sampling, the labelled target table and its splits.

Every random choice is a seeded hash of the values it concerns (never a
partition-dependent generator), so the same seed gives the same rows for any
partitioning and after any task retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import order_hash
from basketry.operators.joins import broadcast_if_small
from basketry.operators.ordering import global_row_number


def periods(cutoff: str) -> tuple[str, str, str]:
    """(start of the earlier year, cut-off, end of the later year) as ISO dates."""
    c = dt.date.fromisoformat(cutoff)
    day = min(c.day, 28) if c.month == 2 else c.day  # 29 February has no counterpart in the years around it
    return dt.date(c.year - 1, c.month, day).isoformat(), cutoff, dt.date(c.year + 1, c.month, day).isoformat()


def _between(c: str, lo: str, hi: str):
    return (F.col(c) >= F.lit(lo).cast("date")) & (F.col(c) < F.lit(hi).cast("date"))


def new_product_ids(new_products: DataFrame) -> DataFrame:
    return new_products.select(F.trim("product_id").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()


def new_product_buyers(kept_lines: DataFrame, new_products: DataFrame, cutoff: str) -> DataFrame:
    """Customers who bought a newly launched product in the year from the cut-off."""
    _, start, end = periods(cutoff)
    later = kept_lines.where(_between("order_date", start, end))
    bought = later.join(broadcast_if_small(new_product_ids(new_products)), "product_id", "left_semi")
    return bought.groupBy("customer_id").agg(
        F.min("order_date").alias("first_new_date"),
        F.countDistinct("product_id").alias("new_products_bought"),
    )


def new_products_bought(kept_lines: DataFrame, new_products: DataFrame, cutoff: str) -> DataFrame:
    """Distinct new products bought by new-product buyers in the later year."""
    _, start, end = periods(cutoff)
    later = kept_lines.where(_between("order_date", start, end))
    return later.join(broadcast_if_small(new_product_ids(new_products)), "product_id", "left_semi").select(
        "product_id"
    ).distinct()


def _draw(df: DataFrame, key: str, n: int, seed: int, stream: str) -> DataFrame:
    """A seeded uniform draw of n rows without replacement (all rows when fewer).

    Rows are ordered by a seeded hash of their key and the first n are kept; the
    top-n selection runs per partition before the final merge, so only n rows
    per partition travel.
    """
    return df.orderBy(order_hash(seed, F.lit(stream), key), F.col(key)).limit(n)


def sample_customers(
    kept_lines: DataFrame, buyers: DataFrame, cutoff: str, n_a: int = 1000, n_b: int = 500, seed: int = 568
) -> DataFrame:
    """n_a earlier-period customers plus n_b of those who later bought a new product."""
    start, end, _ = periods(cutoff)
    pool_a = kept_lines.where(_between("order_date", start, end)).select("customer_id").distinct()
    pool_b = pool_a.join(buyers.select("customer_id"), "customer_id", "left_semi")
    return _draw(pool_a, "customer_id", n_a, seed, "A").union(_draw(pool_b, "customer_id", n_b, seed, "B")).distinct()


def order_key(customer: str = "customer_id", order: str = "order_no"):
    return F.concat_ws("|", F.col(customer), F.col(order))


def positive_rows(kept_lines: DataFrame, sample: DataFrame, cutoff: str) -> DataFrame:
    """Every distinct (order, product) bought by a sampled customer in the earlier or later year.

    The sample has at most n_a + n_b customers, so it is broadcast.
    """
    start, cut, end = periods(cutoff)
    lines = kept_lines.where(_between("order_date", start, end)).join(
        F.broadcast(sample.select("customer_id")), "customer_id", "left_semi"
    )
    return (
        lines.withColumn("key", order_key())
        .groupBy("key", "product_id")
        .agg(F.min("customer_id").alias("customer_id"), F.min("order_no").alias("order_no"), F.min("order_date").alias("order_date"))
        .select(
            "key", "customer_id", "order_no", "product_id", "order_date",
            (F.col("order_date") >= F.lit(cut).cast("date")).alias("is_later"),
            F.lit(1).alias("target"),
        )
    )


def top_products(positives: DataFrame, n: int = 25) -> DataFrame:
    """The n products in the most positive rows, ties by product_id; rank 1..n."""
    counts = positives.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.desc("orders"), F.asc("product_id")).limit(n)
    return global_row_number(top, [F.desc("orders"), F.asc("product_id")], name="rank", partitions=1).select(
        F.col("rank").cast("int").alias("rank"), "product_id", "orders"
    )


def candidate_products(top: DataFrame, new_bought: DataFrame, m: int = 10, seed: int = 568) -> list[str]:
    """Negative-sampling candidates: the top products plus m seeded new products.

    The list has at most n + m entries (parameters, not data size), so it is
    brought to the driver and used as a literal array.
    """
    drawn = _draw(new_bought, "product_id", m, seed, "new")
    rows = top.select("product_id").union(drawn.select("product_id")).distinct().collect()
    return sorted(r["product_id"] for r in rows)


def negative_samples(positives: DataFrame, candidates: list[str], k: int = 5, seed: int = 568) -> DataFrame:
    """Per key, k distinct candidates drawn without replacement, minus those bought under the key.

    The draw sorts the candidate array by a hash of (seed, key, candidate) and
    keeps the first k: a uniform k-subset fixed by the seed and the key.
    """
    if not candidates:
        return positives.sparkSession.createDataFrame([], "key string, product_id string, target int")
    keys = positives.select("key").distinct()
    cand = F.array(*[F.lit(c) for c in candidates])
    seed_col = F.lit(int(seed)).cast("long")
    ranked = F.array_sort(F.transform(cand, lambda x: F.struct(F.xxhash64(seed_col, F.col("key"), x).alias("h"), x.alias("product_id"))))
    drawn = keys.select("key", F.explode(F.slice(ranked, 1, k)).alias("d")).select("key", F.col("d.product_id").alias("product_id"))
    return drawn.join(positives.select("key", "product_id"), ["key", "product_id"], "left_anti").select(
        "key", "product_id", F.lit(0).alias("target")
    )


def target_data(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Positives and negatives with each key's customer, order and period."""
    keys = positives.groupBy("key").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_no").alias("order_no"), F.max("is_later").alias("is_later")
    )
    neg = negatives.join(keys, "key").select("key", "customer_id", "order_no", "product_id", "is_later", "target")
    pos = positives.select("key", "customer_id", "order_no", "product_id", "is_later", "target")
    return pos.unionByName(neg)


def stratified_split(target: DataFrame, seed: int = 568) -> DataFrame:
    """Earlier rows 'fit'; later rows per class alternate 'holdout'/'test' in seeded random order.

    Positions come from a range-partitioned global numbering, so no class is
    gathered into one task; odd positions are hold-out, giving ceil(n/2) of each class.
    """
    later = target.where(F.col("is_later"))
    numbered = global_row_number(
        later, [order_hash(seed, "key", "product_id"), F.col("key"), F.col("product_id")], group_cols=["target"], name="pos"
    )
    later_roles = numbered.withColumn(
        "role", F.when(F.col("pos") % 2 == 1, F.lit("holdout")).otherwise(F.lit("test"))
    ).drop("pos")
    fit = target.where(~F.col("is_later")).withColumn("role", F.lit("fit"))
    return fit.unionByName(later_roles)


def customer_split(target: DataFrame, share: float = 0.25, seed: int = 568) -> DataFrame:
    """Later rows split by customer: a seeded share of customers is tested, the rest hold out."""
    customers = target.where(F.col("is_later")).select("customer_id").distinct()
    n = customers.count()
    n_test = int(share * n + 0.5)
    numbered = global_row_number(customers, [order_hash(seed, "customer_id"), F.col("customer_id")], name="pos")
    test_customers = numbered.where(F.col("pos") <= n_test).select("customer_id", F.lit(True).alias("_test"))
    out = target.join(test_customers, "customer_id", "left")
    role = (
        F.when(~F.col("is_later"), F.lit("fit"))
        .when(F.coalesce(F.col("_test"), F.lit(False)), F.lit("test"))
        .otherwise(F.lit("holdout"))
    )
    return out.withColumn("role", role).drop("_test")
