"""Incremental upkeep of the clean line table.

Each run reads the raw lines loaded after the last committed ``loaded_at``
watermark (up to an optional upper bound), cleans them with the same junk
rules, and appends them to the stored table. Readers take the latest load of each
(order_no, line_no), so a new key is inserted and a stored one replaced.

The table is a list of versions, the oldest and largest first. A run writes its own
lines as a new version and folds the newest stored versions into it while they are
no more than ``FOLD`` times its size. So a small run writes about as many lines as it
reads, a line is rewritten about as often as the logarithm of the number of runs, and
readers meet no more versions than that.

A run writes its version first and then commits a manifest with a higher number,
which lists the versions in force and the watermark. A run stopped before its commit
leaves the old manifest in force; the next run reads the same lines again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning as cl
from basketry.sources.sinks import new_version, write_version

#: A stored version is rewritten together with newer lines once they come to one part in ``FOLD`` of it.
FOLD = 2


def committed(spark: SparkSession, store: str) -> tuple[int, dt.datetime | None, list[tuple[str, int]]]:
    """(number, watermark, versions with the raw lines that went into them) of the last commit; (0, None, []) before the first."""
    try:
        commits = spark.read.parquet(f"{store.rstrip('/')}/_commits")
    except AnalysisException:
        return 0, None, []
    row = commits.orderBy(F.desc("number")).first()
    return (row["number"], row["watermark"], [(v["version"], v["rows"]) for v in row["versions"]]) if row else (0, None, [])


def _read_versions(spark: SparkSession, store: str, versions: list[tuple[str, int]]) -> list[DataFrame]:
    root = f"{store.rstrip('/')}/lines"
    return [spark.read.parquet(f"{root}/version={version}").select(*cl.LINE_COLUMNS) for version, _ in versions]


def merge_lines(tables: list[DataFrame]) -> DataFrame:
    """Latest load per (order_no, line_no) over tables that hold each line once at most."""
    return tables[0] if len(tables) == 1 else cl.latest_per_line(reduce(DataFrame.unionByName, tables))


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """The clean line table as of the last commit, or None before the first line."""
    tables = _read_versions(spark, store, committed(spark, store)[2])
    return merge_lines(tables) if tables else None


def write_increment(
    spark: SparkSession, raw_lines: DataFrame, rows: int, store: str, versions: list[tuple[str, int]]
) -> list[tuple[str, int]]:
    """Write ``raw_lines``, of which there are ``rows``, as a new version; returns the versions that then make up the table."""
    kept, folded = list(versions), []
    while kept and kept[-1][1] <= FOLD * rows:
        folded.append(kept.pop())
        rows += folded[-1][1]
    lines = merge_lines([cl.clean_transactions(raw_lines), *_read_versions(spark, store, folded)])
    version = new_version()
    write_version(lines, f"{store.rstrip('/')}/lines", version)
    return [*kept, (version, rows)]


def run_increment(spark: SparkSession, raw_lines: DataFrame, store: str, upto: dt.datetime | None = None) -> int:
    """Merge the raw lines loaded after the committed watermark (and at or before ``upto``).

    Returns the number of raw lines read by this run.
    """
    number, mark, versions = committed(spark, store)
    batch = raw_lines
    if mark is not None:
        batch = batch.where(F.col("loaded_at") > F.lit(mark))
    if upto is not None:
        batch = batch.where(F.col("loaded_at") <= F.lit(upto))
    read = batch.agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("mark")).first()
    if read["rows"] == 0:
        return 0
    # Lines that land while this run works belong to the next one.
    batch = batch.where(F.col("loaded_at") <= F.lit(read["mark"]))
    versions = write_increment(spark, batch, read["rows"], store, versions)
    spark.createDataFrame(
        [(number + 1, read["mark"], versions)],
        "number long, watermark timestamp_ntz, versions array<struct<version: string, rows: long>>",
    ).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/_commits")
    return read["rows"]


def catch_up(spark: SparkSession, raw_lines: DataFrame, store: str, step_days: int = 90) -> DataFrame:
    """Run increments of ``step_days`` of load time until every raw line is merged."""
    bounds = raw_lines.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds["lo"] is not None:
        upto = (committed(spark, store)[1] or bounds["lo"]) + dt.timedelta(days=step_days)
        while True:
            run_increment(spark, raw_lines, store, upto)
            if upto >= bounds["hi"]:
                break
            upto = upto + dt.timedelta(days=step_days)
    table = read_store(spark, store)
    return cl.clean_transactions(raw_lines.limit(0)) if table is None else table
