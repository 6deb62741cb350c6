"""Exact duplicates of whole texts, safe for a text that holds a third of all rows.

A Misra-Gries sketch finds the digests that may be frequent. Their exact counts
and winners are a bounded table, which is broadcast, so rows of frequent texts
are settled where they are read. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import written

#: Frequent digests that are settled by broadcast, and counters of the sketch that looks for them.
FREQUENT, COUNTERS = 1024, 8192


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_winners(rows: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """(text_sha256, winner, size) of at most ``frequent`` digests of ``rows`` (text_sha256, place), the most common among them.

    The sketch is on Misra-Gries counters: a digest above 1/counters of the rows,
    within its error, is never missed. Its counts are estimates, so sizes and
    winners, the rows of the largest place, are aggregated from the rows themselves.
    """
    candidates = rows.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})").alias("top")).select(
        F.explode("top.item").alias("text_sha256")
    )
    return written(
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("place").alias("winner"), F.count("*").alias("size")),
        "winners",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT, counters: int = COUNTERS
) -> DataFrame:
    """One row per document with the document that its group of equal texts keeps.

    Returns doc_id, keep_id (the largest id of the group), group_size, kept and
    text_sha256. A null text counts as empty. Exactly one row of each group is kept:
    a null id only if its whole group has none, and one of rows that repeat the same
    id. An empty table gives an empty result, and other columns are ignored.
    """
    place = F.struct(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"))
    rows = written(docs.select(place.alias("place"), digest(F.col(text_col)).alias("text_sha256")), "digests")
    winners = F.broadcast(frequent_winners(rows, frequent, counters))
    same = Window.partitionBy("text_sha256")
    shuffled = (
        rows.join(winners, "text_sha256", "left_anti")
        .withColumn("winner", F.max("place").over(same))
        .withColumn("size", F.count("*").over(same))
    )
    return rows.join(winners, "text_sha256").unionByName(shuffled).select(
        "place.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("place.row") == F.col("winner.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, the one of the largest doc_id, all columns as they were.

    Copies of frequent texts are dropped where they are read; the rest is shuffled once.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("place"), digest(F.col("text")).alias("text_sha256"))
    winners = frequent_winners(rows.select("text_sha256", "place"))
    order = Window.partitionBy("text_sha256").orderBy(F.col("place").desc_nulls_last())
    return (
        rows.join(F.broadcast(winners), "text_sha256", "left")
        .where("size is null or place <=> winner")
        .withColumn("nth", F.row_number().over(order))
        .where("nth = 1")
        .select("doc.*")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts of the documents table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
