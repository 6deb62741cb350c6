"""Item-based collaborative filtering over the 18 product groupings.

Everything is kept long and sparse: ``pairs(grouping, customer_id, item)`` is the
binary customer x item relation, ``cosine(grouping, item_i, item_j, ...)`` the
item-item similarity and ``scores(grouping, customer_id, item, score)`` the
customer-item affinity. Absent rows mean 0.

Plan shape:

* ``pairs`` is hash-partitioned on (grouping, customer_id). The co-purchase
  self-join and the score aggregation both cluster on that key, so neither
  shuffles the pairs again.
* Binary vectors make the cosine norms plain counts, so only co-purchase counts
  ``n_ij`` are aggregated (for i < j, then mirrored); per-item counts come from a
  small aggregate. The expansion per customer is bounded by the number of
  distinct items that customer holds in the grouping (a product-dimension
  bound), not by how many lines the customer has.
* The neighbour table (at most 11 rows per item) is broadcast after a size
  check, so the hot best-selling item never lands in one join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small


def purchase_attrs(kept_lines: DataFrame, item_long: DataFrame, cutoff: str) -> DataFrame:
    """Distinct pre-cut-off (customer, product) purchases with the product's 18 item values."""
    bought = (
        kept_lines.where(F.col("order_date") < F.lit(cutoff).cast("date"))
        .select("customer_id", "product_id")
        .distinct()
        .repartition("customer_id")
    )
    return bought.join(broadcast_if_small(item_long), "product_id").select(
        "customer_id", "product_id", "grouping", "item"
    )


def customer_item_pairs(attrs: DataFrame) -> DataFrame:
    """Distinct (grouping, customer_id, item), clustered by (grouping, customer_id).

    Purchases that are clustered by customer need no shuffle for the duplicates to go; only
    what is left is dealt out by grouping as well.
    """
    return attrs.select("grouping", "customer_id", "item").distinct().repartition("grouping", "customer_id")


def item_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("grouping", "item").agg(F.count(F.lit(1)).alias("n"))


def item_cosine(pairs: DataFrame) -> DataFrame:
    """Cosine of binary purchase vectors for every ordered item pair with a shared customer.

    sim = n_ij / sqrt(n_i * n_j); ``sim_key`` = n_ij^2 / (n_i * n_j) is the exact
    fraction as a correctly rounded double, so equal fractions tie exactly.
    """
    a = pairs.select("grouping", "customer_id", F.col("item").alias("item_i"))
    b = pairs.select("grouping", "customer_id", F.col("item").alias("item_j"))
    upper = (
        a.join(b, ["grouping", "customer_id"])
        .where(F.col("item_i") < F.col("item_j"))
        .groupBy("grouping", "item_i", "item_j")
        .agg(F.count(F.lit(1)).alias("co_customers"))
    )
    counts = broadcast_if_small(item_counts(pairs))
    ni = counts.select("grouping", F.col("item").alias("item_i"), F.col("n").alias("n_i"))
    nj = counts.select("grouping", F.col("item").alias("item_j"), F.col("n").alias("n_j"))
    upper = upper.join(ni, ["grouping", "item_i"]).join(nj, ["grouping", "item_j"])
    mirrored = upper.select(
        "grouping", F.col("item_j").alias("item_i"), F.col("item_i").alias("item_j"),
        "co_customers", F.col("n_j").alias("n_i"), F.col("n_i").alias("n_j"),
    )
    diagonal = counts.select(
        "grouping", F.col("item").alias("item_i"), F.col("item").alias("item_j"),
        F.col("n").alias("co_customers"), F.col("n").alias("n_i"), F.col("n").alias("n_j"),
    )
    full = upper.select(*mirrored.columns).unionByName(mirrored).unionByName(diagonal)
    co = F.col("co_customers").cast("double")
    ninj = F.col("n_i").cast("double") * F.col("n_j").cast("double")
    return full.select(
        "grouping", "item_i", "item_j", F.col("co_customers").cast("long").alias("co_customers"),
        (co / F.sqrt(ninj)).alias("sim"),
        ((co * co) / ninj).alias("sim_key"),
    )


def top_neighbours(cosine: DataFrame, n: int = 11) -> DataFrame:
    """The n most similar items of each item (itself included), ties by item_j ascending."""
    w = Window.partitionBy("grouping", "item_i").orderBy(F.desc("sim_key"), F.asc("item_j"))
    return (
        cosine.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("grouping", "item_i", F.col("rank").cast("int").alias("rank"), "item_j", "sim")
    )


def cf_scores(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """score(u, i) = sum_{j in N(i)} sim_ij * b(u, j) / sum_{j in N(i)} sim_ij, rows with score > 0.

    A customer's absent (u, j) rows add 0 to the numerator, so only held items
    are joined to the neighbour lists they appear in. The held items are dealt out by
    customer before that, so the terms, some ten times as many, are summed where they arise.
    """
    nb = neighbours.select("grouping", "item_i", "item_j", "sim")
    den = nb.groupBy("grouping", "item_i").agg(F.sum("sim").alias("den"))
    nb = broadcast_if_small(nb.join(den, ["grouping", "item_i"]))
    held = pairs.select("grouping", "customer_id", F.col("item").alias("item_j")).repartition("grouping", "customer_id")
    num = (
        held.join(nb, ["grouping", "item_j"])
        .groupBy("grouping", "customer_id", "item_i")
        .agg(F.sum("sim").alias("num"), F.first("den").alias("den"))
    )
    return num.select(
        "grouping", "customer_id", F.col("item_i").alias("item"),
        F.least(F.col("num") / F.col("den"), F.lit(1.0)).alias("score"),
    ).where(F.col("score") > 0)


def recommend_top_items(pairs: DataFrame, scores: DataFrame, grouping: str = "brand", k: int = 5) -> DataFrame:
    """Per customer the k highest-scoring items of one grouping that the customer does not hold."""
    held = pairs.where(F.col("grouping") == grouping)
    cand = scores.where(F.col("grouping") == grouping).join(
        held, ["grouping", "customer_id", "item"], "left_anti"
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("item"))
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_id", F.col("rank").cast("int").alias("rank"), "item", "score")
    )


def unbought_items(item_long: DataFrame, pairs: DataFrame) -> DataFrame:
    """(grouping, item) values carried by products but bought by no customer before the cut-off."""
    carried = item_long.groupBy("grouping", "item").agg(F.count(F.lit(1)).alias("products"))
    bought = pairs.select("grouping", "item").distinct()
    return carried.join(bought, ["grouping", "item"], "left_anti").select(
        "grouping", "item", F.col("products").cast("long").alias("products")
    )


def customer_category_matrix(pairs: DataFrame, labels: tuple[str, ...]) -> DataFrame:
    """Wide 0/1 matrix of the category groups each customer bought (few fixed columns)."""
    cat = pairs.where(F.col("grouping") == "category")
    wide = cat.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("item") == lab, 1).otherwise(0)).cast("int").alias(lab.replace(".", "_")) for lab in labels]
    )
    return wide


def grouping_summary(pairs: DataFrame, cosine: DataFrame, scores: DataFrame, groupings: tuple[str, ...]) -> DataFrame:
    """Per grouping: distinct customers and items of its pairs and row counts of each table."""
    p = pairs.groupBy("grouping").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("item").alias("items"),
        F.count(F.lit(1)).alias("pairs"),
    )
    c = cosine.groupBy("grouping").agg(F.count(F.lit(1)).alias("cosine_rows"))
    s = scores.groupBy("grouping").agg(F.count(F.lit(1)).alias("score_rows"))
    spark = pairs.sparkSession
    names = spark.createDataFrame([(g,) for g in groupings], "grouping string")
    out = names.join(p, "grouping", "left").join(c, "grouping", "left").join(s, "grouping", "left")
    return out.select(
        "grouping",
        *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in ("customers", "items", "pairs", "cosine_rows", "score_rows")],
    )
