"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into so few segments that two linked ones differ by at most
one bit in some segment. Each segment is indexed once per bit with that bit left
out, so an equality on such a variant finds every linked pair. Equal
fingerprints are one entry, and each bucket gives the links of a spanning forest
instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.session import written

#: Fingerprints of one bucket that a task compares at once; larger buckets are dealt out as pairs of blocks.
BLOCK = 20_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of the word shingles of ``text`` (repeats count), as a signed number; 0 without words.

    Letters A-Z are lower-cased and words are split at ASCII white space. A bit is
    set if it is set in over half of the XXH64 hashes (seed 42) of the shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) of every document; a null text has no words."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": [fingerprint(t, shingle) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(of, f"doc_id {kind}, fp long")


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, as numpy counts those of a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def forest(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links (smallest of its group, other) that connect the values within ``bits`` differing bits of each other.

    Every value is compared with those not yet reached, so a dense group costs
    little more than one comparison a value.
    """
    left, links = np.sort(values), []
    while len(left) > 1:
        root, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            near = differing(left, queue.pop()) <= bits
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(root), int(x)) for x in found]
                queue += list(found)
    return links


def _verified(bits: int):
    """Links of the buckets of a partition that is sorted by bucket."""

    def links(key: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(np.any(key[1:] != key[:-1], axis=1)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(fp)]))
        two = starts[ends - starts == 2]
        two = two[differing(fp[two], fp[two + 1]) <= bits]
        rest = [x for s, e in zip(starts, ends, strict=True) if e - s > 2 for x in forest(fp[s:e], bits)]
        more = np.array(rest, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": np.concatenate((fp[two], more[:, 0])), "b": np.concatenate((fp[two + 1], more[:, 1]))})

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, fp = np.empty((0, 3), np.int64), np.empty(0, np.int64)
        for batch in batches:
            key = np.concatenate((key, batch[["bucket", "i", "j"]].to_numpy(np.int64)))
            fp = np.concatenate((fp, batch["fp"].to_numpy(np.int64)))
            if len(fp):
                whole = np.flatnonzero(np.any(key != key[-1], axis=1))
                cut = int(whole[-1]) + 1 if len(whole) else 0  # the last bucket may go on in the next batch
                if cut:
                    yield links(key[:cut], fp[:cut])
                key, fp = key[cut:], fp[cut:]
        if len(fp):
            yield links(key, fp)

    return of


def fingerprint_links(distinct: DataFrame, bits: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all values of ``distinct`` (fp) within ``bits`` differing bits.

    Values are connected if a chain of pairs within ``bits`` joins them; the links
    are verified and are at most one less than the values of each bucket.
    """
    parts = bits // 2 + 1  # with so many segments, one of them differs by at most one bit
    edges = [64 * k // parts for k in range(parts + 1)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    variants = F.array(
        *(
            F.struct(F.lit(bit).alias("bit"), F.lit(signed((1 << hi) - (1 << lo) & ~(1 << bit))).cast("long").alias("mask"))
            for lo, hi in zip(edges, edges[1:], strict=False)
            for bit in range(lo, hi)
        )
    )
    indexed = distinct.select("fp", F.explode(variants).alias("v")).select(
        "fp", F.expr("xxhash64(v.bit, fp & v.mask)").alias("bucket")
    )
    shared = (
        indexed.withColumn("n", F.count("*").over(Window.partitionBy("bucket")))
        .where("n > 1")
        .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")
    )
    return (
        shared.repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j")
        .mapInPandas(_verified(bits), "a long, b long")
        .distinct()
    )


def linked(prints: DataFrame, first: str, bits: int) -> DataFrame:
    """(fp, least, root) of each fingerprint of the written table ``prints``: its least ``first``, and one root for all that are linked."""
    groups = written(prints.groupBy("fp").agg(F.min(first).alias("least")), "groups")
    roots = written(components(fingerprint_links(groups.select("fp"), bits)), "roots")
    return groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that a chain of fingerprints within
    ``bits`` differing bits reaches, itself included. Documents without words share
    fingerprint zero. Null ids have a component but never name one unless all its
    ids are null. An empty table gives an empty result; other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    labelled = linked(prints, "doc_id", bits)
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = labelled.select("fp", "root").join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one of its smallest doc_id, all columns as they were.

    Rows are told apart by a number that is written with them, so ids may be null or
    repeat. A null id is kept only if its whole group has none.
    """

    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = written(docs.select(place.alias("place"), F.struct("*").alias("doc"), fp("text").alias("fp")), "numbered")
    kept = linked(rows, "place", bits).groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.row").alias("kept"))
    return rows.join(kept, F.col("place.row") == F.col("kept"), "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the documents table: four-word shingles, four bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
