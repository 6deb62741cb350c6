"""Mix sources to target weights by Sainte-Laguë apportionment of all words of the mix.

Sources compete for the words with the quotients target / (2k + 1), k = 0, 1, ...,
and the highest ones win. The documents of a source lie in seeded order, dealt by
hash into shards of about equal size, and its quota covers them from the start, over
again if it exceeds what they hold. Only the shard in which the quota ends is counted
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import written

#: Weights of the sources in their order, repeating; most times that a source is used; words of a shard.
WEIGHTS, REPEATS, SHARD = (5, 2, 1), 3, 131_072
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size): weighted shares of all words, none above ``repeats`` times its source.

    Sources take the weights in code-point order, null last. What a source cannot
    take is shared among the others by weight: filled in the order in which they
    reach their limit, the level of words per weight rises until it holds for all
    that are left, so it is the highest one found on the way.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.sum("limit").over(order) + F.col("limit")) / (
        F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight")
    )
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * repeats)
        .withColumn("level", level)
        .select(
            "source", "source_size",
            F.least(F.col("limit").cast("double"), F.max("level").over(every) * F.col("weight")).alias("target"),
        )
    )


def source_quotas(targets: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """``targets`` (source, source_size, target) with quota, the whole words of each source; their sum is that of the targets.

    The divisor that gives this sum is so near 1 that ``low`` words are certain and
    at most one more than ``high`` compete, about two for each source.
    """
    every = Window.partitionBy()
    total = F.sum("target").over(every)
    slack = F.count("*").over(every) / (2 * F.greatest(total, F.lit(1.0)))
    bounds = targets.select(
        "*", F.round(total).cast("long").alias("total"),
        F.greatest(F.lit(0), F.floor(F.col("target") * (1 - slack) + 0.5)).cast("long").alias("low"),
        F.floor(F.col("target") * (1 + slack) + 0.5).cast("long").alias("high"),
    ).withColumn("open", F.col("total") - F.sum("low").over(every))
    best = Window.orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), F.col("source").asc_nulls_last(), "k")
    return (
        bounds.withColumn("k", F.explode(F.sequence("low", "high")))
        .withColumn("won", F.row_number().over(best) <= F.col("open"))
        .groupBy("source", "source_size", "target", "low")
        .agg(F.count_if("won").alias("more"))
        .select("source", "source_size", "target", F.least(F.col("low") + F.col("more"), F.col("source_size") * repeats).alias("quota"))
    )


def apportion(docs: DataFrame, sizes: DataFrame, seed: int = 0, shard: int = SHARD, **targets) -> DataFrame:
    """``docs`` (row, doc_id, source, size) with source_size, target and taken, the words that the mix takes of each.

    ``sizes`` holds doc_id, source and size of the same documents. ``row`` is carried along.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    place = F.xxhash64(F.lit(seed), "doc_id", "source", "size")
    number = F.pmod(F.xxhash64("place"), F.lit(total // shard + 1))
    quotas = source_quotas(source_targets(sizes, **targets), targets.get("repeats", REPEATS))
    # What is left of a quota after whole rounds ends in one shard of the source; those before it are taken whole.
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    held = sizes.withColumn("place", place).groupBy("source", number.alias("shard")).agg(F.sum("size").alias("held"))
    ends = held.withColumn("end", F.sum("held").over(before)).withColumnRenamed("source", "of")
    rest = F.when(F.col("source_size") > 0, F.expr("quota % source_size")).otherwise(0)
    last = F.struct(F.col("shard").alias("shard"), (F.col("rest") - F.col("end") + F.col("held")).alias("left"))
    found = written(
        quotas.withColumn("rest", rest)
        .join(ends, F.col("source").eqNullSafe(F.col("of")))
        .groupBy(F.col("source").alias("of"), "source_size", "target", "quota")
        .agg(F.min(F.when(F.col("end") > F.col("rest"), last)).alias("last")),
        "quotas",
    )
    order = Window.partitionBy("shard", "source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    part = (
        F.when(F.col("shard") < F.col("last.shard"), F.col("size"))
        .when(F.col("shard") > F.col("last.shard"), 0)
        .otherwise(F.greatest(F.lit(0), F.least("size", F.col("last.left") - F.col("end") + F.col("size"))))
    )
    taken = F.when(F.col("source_size") > 0, F.expr("quota div source_size") * F.col("size") + part).otherwise(0)
    return (
        docs.join(found, docs["source"].eqNullSafe(found["of"]))
        .withColumn("place", place)
        .withColumn("shard", number)
        .withColumn("end", F.sum("size").over(order))
        .withColumn("taken", taken.cast("long"))
        .select(*docs.columns, "source_size", "target", "taken")
    )


def words(text: Column) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def mix_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document.

    Texts that are null or hold no word have size 0 and nothing taken. No document
    is taken more than three times its size. The same rows and seed give the same
    result on any partitioning. Other columns are ignored; an empty table gives an
    empty result.
    """
    sizes = written(docs.select("doc_id", "source", words(F.col("text")).alias("size")), "sizes")
    return apportion(sizes, sizes, seed).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents: each as often as it is taken, a last part cut after its words, columns as they were.

    A cut text is joined by single spaces, and n_chars, if there is one, follows the text.
    """
    size = words(F.col("text")).alias("size")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", size)
    times = F.sequence(F.lit(0), F.expr("(taken - 1) div size")).alias("time")
    sizes = written(docs.select("doc_id", "source", size), "sizes")
    some = apportion(rows, sizes, seed).where("taken > 0").select("row", "size", "taken", F.explode(times).alias("time"))
    left = F.expr("cast(taken - time * size as int)")
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(_WORD), F.lit(0)), 1, left), " ")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(cut)
    given = {"text": text}
    if "n_chars" in docs.columns:
        given["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return some.select(*(given.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of the documents table."""
    return mix_sizes(spark.read.parquet(f"{folder}/documents.parquet"))
