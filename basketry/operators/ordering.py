"""Global orderings without funnelling a large group through one task.

A window with no (or a very coarse) ``partitionBy`` makes Spark move every row of
the group into a single task. The helpers here range-partition the rows on the
ordering keys instead, number or sum them inside each range partition, and add
the totals of all earlier partitions, taken from a small per-partition summary
(at most partitions x groups rows) that is broadcast back.

The range bounds come from sampling, which may pick other bounds when the
input is evaluated again; the locally numbered rows are therefore
checkpointed once, and the summary is computed from that same data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df, group_cols, order_cols, partitions):
    keys: list[Column] = [F.col(c) for c in group_cols] + list(order_cols)
    return (
        df.repartitionByRange(_partitions(df, partitions), *keys)
        .withColumn("_part", F.spark_partition_id())
    )


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based row number within ``group_cols`` in ``order_cols`` order.

    ``order_cols`` must make the order total (end with a unique key) so the
    numbering is reproducible when a task is retried.
    """
    ranged = _ranged(df, group_cols, order_cols, partitions)
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w)).checkpoint(eager=True)
    counts = local.groupBy("_part", *group_cols).agg(F.max("_local").alias("_n"))
    prev_w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(prev_w), F.lit(0))).drop("_n")
    return (
        local.join(F.broadcast(offsets), ["_part", *group_cols])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def global_running_sums(
    df: DataFrame,
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` = running sum of each value column (current row included)."""
    ranged = _ranged(df, group_cols, order_cols, partitions)
    local_w = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged
    for v in value_cols:
        local = local.withColumn(f"_l_{v}", F.sum(v).over(local_w))
    local = local.checkpoint(eager=True)
    totals = local.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    prev_w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals
    for v in value_cols:
        offsets = offsets.withColumn(f"_o_{v}", F.coalesce(F.sum(f"_t_{v}").over(prev_w), F.lit(0)))
    offsets = offsets.select("_part", *group_cols, *[f"_o_{v}" for v in value_cols])
    out = local.join(F.broadcast(offsets), ["_part", *group_cols])
    for v in value_cols:
        out = out.withColumn(prefix + v, F.col(f"_o_{v}") + F.col(f"_l_{v}"))
    return out.drop("_part", *[f"_l_{v}" for v in value_cols], *[f"_o_{v}" for v in value_cols])
