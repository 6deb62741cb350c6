"""Find secrets in texts and tell credentials of one owner from examples that everybody copies.

Patterns give candidate spans. Their values, as hashes, are counted over the whole
corpus by the owners and repositories that hold them: a value that many owners or
very many repositories have is an example from some manual, any other looks live. Long mixed tokens
without any keyword beside them are findings only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.joins import heavy_keys, join_facts
from basketry.session import written

#: Pattern of each kind, the group that holds its value, and the least length of that value, in the order of the report.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Tokens that count only if few owners have them: no keyword, but small and capital letters and digits in one run.
BARE = ("bare", r"[A-Za-z0-9+/_-]{24,}", r"(?=.*[a-z])(?=.*[A-Z]).*[0-9]")
#: From so many distinct owners on, or so many repositories of any owners, a value is a widely copied example.
COPIED, SPREAD = 3, 20


def _matches(text: Column, kind: str, pattern: str, group: int, least: int, looks: str = "") -> Column:
    """All matches of a pattern: kind, i (their order), gap (characters since the last one), size, ok and a hash of the value."""
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole

    def match(x: Column, i: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["whole"]).alias("size"),
            ((F.length(x["value"]) >= least) & x["value"].rlike(looks)).alias("ok"),
            F.sha2(x["value"], 256).alias("value"),
        )

    zipped = F.arrays_zip(whole.alias("whole"), gaps.alias("gap"), value.alias("value"))
    found = F.transform(F.filter(zipped, lambda x: x["whole"].isNotNull()), match)
    return F.when(text.rlike(pattern), found).otherwise(F.array())


def candidates(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` (row, doc_id) and their candidate spans (row, owner, repository, kind, start, end, value)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [_matches(text, kind, *rule) for kind, rule in KINDS.items()] + [_matches(text, BARE[0], BARE[1], 0, 0, BARE[2])]
    rows = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).alias("owner"),
            F.col(repository).alias("repository"), F.concat(*kinds).alias("found"),
        ),
        "matches",
    )
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        rows.select("row", "owner", "repository", F.inline("found"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
        .where("ok")
        .select("row", "owner", "repository", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value")
    )
    return rows.select("row", "doc_id"), spans


def ownership(spans: DataFrame) -> DataFrame:
    """(value, owners, repositories): how many distinct ones of each hold a value; null counts as one."""
    held = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    return (
        held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def find_secrets(docs: DataFrame, copied: int = COPIED, spread: int = SPREAD) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` and their findings: row, kind, start, end, value, owners, repositories and live.

    Positions count characters, and the end is exclusive. ``value`` is a hash, so no
    secret is stored. A finding is live if fewer than ``copied`` owners and fewer
    than ``spread`` repositories have its value. Matches of a kind do not overlap; bare tokens are left out if they are
    copied or overlap another finding. A null text is empty, a null owner is one
    owner, and repeated rows have their own findings.
    """
    rows, spans = candidates(docs)
    spans = written(spans, "spans")
    rated = join_facts(spans, ownership(spans), "value", heavy_keys(spans, "value")).withColumn(
        "live", (F.col("owners") < copied) & (F.col("repositories") < spread)
    )
    named, bare = rated.where(F.col("kind") != BARE[0]), rated.where((F.col("kind") == BARE[0]) & F.col("live"))
    n = named.select(F.col("row").alias("r"), F.col("start").alias("s"), F.col("end").alias("e"))
    alone = bare.join(n, (F.col("row") == F.col("r")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end")), "left_anti")
    return rows, named.unionByName(alone)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Findings in each text of the documents table: counts, a digest of the pattern kinds, and all spans as text."""
    rows, found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    order = {k: i for i, k in enumerate([*KINDS, BARE[0]])}
    rank = F.element_at(F.create_map(*(F.lit(x) for kv in order.items() for x in kv)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("text"))
    each = found.groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in order),
        F.count_if("live").alias("n_live"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    )
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["text"]), ",")
    named = F.filter("spans", lambda s: s["rank"] < order[BARE[0]])
    none = F.lit(0).cast("long")
    return rows.join(each, "row", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", none).alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce(joined(named), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("spans")), F.lit("")).alias("spans"),
        F.coalesce(f"n_{BARE[0]}", none).alias(f"n_{BARE[0]}"),
        F.coalesce("n_live", none).alias("n_live"),
    )
