"""Joins that broadcast a side only after checking its size, and joins on keys that hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (products and what is derived from them) stay far below these.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256_000_000

#: Keys that are looked for as heavy, and counters of the sketch that finds them.
HEAVY_KEYS, COUNTERS = 256, 4096


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    Beyond the bounds the plain DataFrame is returned and Spark plans a shuffle
    join instead, so a dimension that outgrows memory degrades to a slower plan
    rather than failing.
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def heavy_keys(rows: DataFrame, key: str, most: int = HEAVY_KEYS, counters: int = COUNTERS) -> list:
    """The ``most`` values of a column that hold the most rows, from a sketch of bounded size.

    A value that holds more than 1/``counters`` of all rows is not missed if there is room for it.
    """
    top = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {most}, {counters})").alias("top")).first()["top"]
    return [entry["item"] for entry in top or []]


def join_facts(rows: DataFrame, facts: DataFrame, key: str, heavy: list, how: str = "inner") -> DataFrame:
    """Inner or left join of ``rows`` to ``facts``, which has one row for each value of ``key`` at most.

    A shuffle would bring all rows of a key together. Rows of ``heavy`` keys stay where they
    are: the facts of these few keys are broadcast. The other rows are joined by a shuffle.
    """
    if not heavy:
        return rows.join(facts, key, how)
    is_heavy = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    kept = rows.where(is_heavy).join(F.broadcast(facts.where(is_heavy)), key, how)
    return kept.unionByName(rows.where(~is_heavy).join(facts.where(~is_heavy), key, how))
