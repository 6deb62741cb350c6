"""Filter page captures by dated URL lists, as the lists stood when each page was fetched.

A list is a log of entries that are added and removed. Each addition is valid until
the next change of its entry. A capture is tested against the entries that cover
its URL, by an equality on the covering domain or path and the as-of condition on
the interval, so a later change of a list never rewrites earlier decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import written

_PARTS = r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"


def intervals(changes: DataFrame) -> DataFrame:
    """(entry, action, since, until) from ``changes`` (entry, action, at, listed): when each entry was on the list.

    An entry is a domain, which covers its subdomains, or a domain with a path, which
    covers all that lies below it. ``action`` is block or allow. until is exclusive,
    and null while the entry is on the list. Of changes at the same moment the
    removal comes last; changes without entry, action or moment are ignored.
    """
    entry = F.rtrim(F.regexp_replace(F.lower(F.trim("entry")), r"^www\.", ""), F.lit("/"))
    order = Window.partitionBy("entry", "action").orderBy("since", F.desc("listed"))
    known = changes.where("entry is not null and action is not null and at is not null and listed is not null")
    return (
        known.select(entry.alias("entry"), "action", F.col("at").alias("since"), "listed")
        .withColumn("until", F.lead("since").over(order))
        .where("listed and entry != '' and (until is null or since < until)")
        .drop("listed")
    )


def covering(url: Column, depth: int) -> Column:
    """The entries that could cover a URL: its domain and each parent domain, and its host with up to ``depth`` path segments."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _PARTS, 1)), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.slice(F.filter(F.split(F.lower(F.regexp_extract(url, _PARTS, 2)), "/"), lambda s: s != ""), 1, depth)
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i), "/")))
    return F.array_distinct(F.concat(domains, F.filter(paths, lambda p: ~p.endswith("/"))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and more) with blocked, entry and since of the entry that decided.

    The longest entry that was listed at fetch time decides; of equal ones, allow
    does. Captures that no entry covers, or without url or time, are not blocked.
    Each URL and moment is tested once, however often it was captured; repeated rows
    get equal answers. An empty list or table is allowed. Columns named blocked,
    entry or since are replaced.
    """
    spans = written(intervals(changes), "intervals")
    depth = spans.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    moments = captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    best = F.struct(F.length("entry").alias("size"), (F.col("action") == "allow").alias("allowed"), "entry", "since")
    decided = (
        moments.withColumn("entry", F.explode(covering(F.col("url"), depth)))
        .join(spans, "entry")
        .where("since <= fetched_at and (until is null or fetched_at < until)")
        .groupBy("url", "fetched_at")
        .agg(F.max(best).alias("best"))
        .select("url", "fetched_at", (~F.col("best.allowed")).alias("blocked"), "best.entry", "best.since")
    )
    return (
        captures.drop("blocked", "entry", "since")
        .join(decided, ["url", "fetched_at"], "left")
        .withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    )
