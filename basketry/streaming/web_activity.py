"""Streaming daily web activity with late rows set aside.

The web-hit export is read as a file stream, and each micro-batch is appended to
a landing table: rows whose arrival lags their event time by more than the allowed
delay to the quarantine side, the others to the on-time side. The stream keeps no
state, so a file may arrive in any order and at any time without losing a row.
Repeated rows are removed when the landing table is read.

A micro-batch overwrites its own partition of the landing table. A batch that is
replayed after a stop, even one stopped half-way through a write, therefore leaves
the same rows as one that ran once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.raw import RAW_SCHEMAS

LANDED = T.StructType([*RAW_SCHEMAS["web_hits"].fields, T.StructField("batch", T.LongType()), T.StructField("late", T.BooleanType())])


def stream_web_hits(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    checkpoint: str,
    allowed_delay_hours: int = 48,
    file_glob: str = "web_hits*.parquet",
    files_per_batch: int | None = None,
) -> None:
    """Process every web-hit file available in ``source_folder`` and stop.

    ``file_glob`` names files, or folders of part files as Spark writes them.

    ``checkpoint`` holds the stream's offsets; running again with the same checkpoint
    continues where the last run stopped.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["web_hits"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    hits = reader.parquet(f"{source_folder.rstrip('/')}/{file_glob}")
    late = F.col("received_at") > F.col("hit_time") + F.expr(f"INTERVAL '{int(allowed_delay_hours)}' HOUR")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("batch", F.lit(batch_id)).withColumn("late", F.coalesce(late, F.lit(False)))
        landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "late").parquet(
            f"{output_folder.rstrip('/')}/hits"
        )

    query = (
        hits.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_activity(on_time: DataFrame) -> DataFrame:
    """Per (event day, category): distinct on-time rows and distinct logged-in customers."""
    rows = on_time.select(
        F.to_date("hit_time").alias("event_date"), F.lower(F.trim("event_category")).alias("event_category"), "customer_id"
    )
    return rows.groupBy("event_date", "event_category").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("customer_id").alias("customers")
    )


def landed_hits(spark: SparkSession, output_folder: str, late: bool) -> DataFrame:
    """The distinct late, or on-time, rows that have arrived so far."""
    try:
        hits = spark.read.schema(LANDED).parquet(f"{output_folder.rstrip('/')}/hits")
    except AnalysisException:
        hits = spark.createDataFrame([], LANDED)
    return hits.where(F.col("late") == late).drop("batch", "late").distinct()


def web_activity_result(spark: SparkSession, output_folder: str) -> DataFrame:
    return daily_activity(landed_hits(spark, output_folder, late=False))
