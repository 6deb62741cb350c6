"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is a plain decimal number: optional minus, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
INT_DATE = r"^[0-9]{8}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """Lower-case and drop every ASCII punctuation character and all white space."""
    return F.regexp_replace(F.lower(col(c)), r"[\p{Punct}\s]+", "")


def plain_number(c: str | Column) -> Column:
    """Numeric value of text that is a plain decimal number, else 0 (null included)."""
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double")).otherwise(F.lit(0.0))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or an impossible date, gives null."""
    t = col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_dmy_date(c: str | Column) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else, or an impossible date, gives null."""
    t = col(c)
    return F.when(t.rlike(DMY_DATE), F.try_to_date(t, "dd/MM/yyyy"))


def parse_int_date(c: str | Column) -> Column:
    """An int written as ``yyyyMMdd`` to a date; other numbers give null."""
    t = col(c).cast("string")
    return F.when(t.rlike(INT_DATE), F.try_to_date(t, "yyyyMMdd"))


def unit_hash(seed: int | Column, *cols: str | Column) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the given values.

    It depends only on the values, never on partitioning or row order, so a
    seeded draw is reproduced exactly after a task or executor is retried.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    h = F.xxhash64(seed_col, *[col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def order_hash(seed: int, *cols: str | Column) -> Column:
    """A seeded 64-bit sort key for draws without replacement."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), *[col(c) for c in cols])


def safe_name(c: Column) -> Column:
    """Column-name form of a label: characters outside a-z, A-Z, 0-9 and '_' become '_'."""
    return F.regexp_replace(c, r"[^a-zA-Z0-9_]", "_")


def python_safe_name(label: str) -> str:
    import re

    return re.sub(r"[^a-zA-Z0-9_]", "_", label)
