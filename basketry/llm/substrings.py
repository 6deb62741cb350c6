"""Remove passages that repeat anywhere in a corpus, byte for byte, by distributed prefix doubling.

Ranking every position of a corpus is too much, so positions are chosen by
content first: a string of the threshold's length always holds one whose gram has
the least hash within it, at the same place in each of its copies. Around these
anchors, the strings that could repeat are ranked at growing lengths. Spark groups
pairs of (rank of the part that is known to repeat, rank of the whole string):

* equal pairs are copies, whatever part of them is looked at, and need no more rounds;
* a first rank that occurs once ends the search there, as nothing longer can repeat;
* other strings are divided into fewer starts with a longer common part, until the
  common part has reached the threshold.

Of equal strings one goes on for all of them, so a passage with very many copies is
a single row after the first round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import discard, written

#: Bytes from which on a repeated string is removed, and how many times fewer starts a string has from round to round.
LENGTH, DIVIDE = 200, 6
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of the rolling hash and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def _sliding(x: np.ndarray, width: int, least: Callable) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        x, span = least(x[:-span], x[span:]), 2 * span
    return least(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


def anchors(raw: bytes, length: int = LENGTH) -> np.ndarray:
    """Positions so chosen that each string of ``length`` bytes holds one, at a place that depends on its bytes alone."""
    gram = max(1, 2 * length // 7)
    width = length - gram + 1
    up, down = _powers(_BLOCK + length)
    found = [np.empty(0, np.int64)]
    for start in range(0, len(raw) - length + 1, _BLOCK):
        part = np.frombuffer(raw, np.uint8, min(_BLOCK + length - 1, len(raw) - start), start)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * down[: len(part)], dtype=np.uint64, out=sums[1:])
        h = (sums[gram:] - sums[:-gram]) * up[: len(part) - gram + 1]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        edge = np.zeros(width - 1, np.uint64)
        least = np.concatenate((edge, _sliding(h, width, np.minimum), edge))
        found.append(np.flatnonzero(_sliding(least, width, np.maximum) == h) + start)
    return np.unique(np.concatenate(found))


def _ranked(length: int, parent: int, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Ranks of the strings of ``size`` starts that the open strings of ``parent`` starts, or all anchors, are divided into.

    A string belongs to an anchor and holds the starts from ``first`` to
    ``first + size - 1`` bytes before it. ``part`` ranks what all its strings of
    ``length`` bytes share, and ``whole`` what they cover together within the text.
    """
    starts = length - max(1, 2 * length // 7) + 1

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rank = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows, parts, wholes = [], [], []
            given = batch["open"] if "open" in batch else [None] * len(batch)
            for doc, mark, raw, strings in zip(batch["doc"], batch["mark"], batch["raw"], given, strict=True):
                if strings is None:
                    strings = [{"at": at, "first": 0} for at in anchors(raw, length).tolist()]
                for s in strings:
                    at = s["at"]
                    for first in range(s["first"], min(s["first"] + parent, starts), size):
                        last = min(first + size, starts) - 1
                        near, far = max(first, at + length - len(raw)), min(last, at)
                        if near <= far:
                            rows.append((doc, mark, at, first))
                            parts.append(rank(raw[at - first : at - last + length], first))
                            wholes.append(rank(raw[at - far : at - near + length], near << 32 | far))
            out = pd.DataFrame(rows, columns=["doc", "mark", "at", "first"])
            yield out.assign(part=np.array(parts, np.uint64).view(np.int64), whole=np.array(wholes, np.uint64).view(np.int64))

    return of


def _texts(docs: DataFrame) -> DataFrame:
    """Bytes of each text; doc and mark tell rows apart but for those that repeat both id and text."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64(raw, "doc_id").alias("mark"), raw.alias("raw")
    )


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, mark, start, end): spans that cover every byte of a repeated string of ``length`` bytes; they may overlap and pass the text's end."""
    texts = _texts(docs).where(F.length("raw") >= length).drop("doc_id")
    parent = size = starts = length - max(1, 2 * length // 7) + 1
    open_, spans = None, []
    while True:
        source = texts
        if open_ is not None:
            source = texts.join(open_.groupBy("doc", "mark").agg(F.collect_set(F.struct("at", "first")).alias("open")), ["doc", "mark"])
        ranked = written(
            source.mapInPandas(_ranked(length, parent, size), "doc long, mark long, at long, first int, part long, whole long"), "ranked"
        )
        more = F.col("count") > 1
        shared = written(ranked.join(ranked.groupBy("part", "first").count().where(more), ["part", "first"], "left_semi"), "shared")
        discard(ranked)
        pair = ["part", "first", "whole"]
        classes = written(shared.groupBy(*pair).agg(F.count("*").alias("count"), F.min(F.struct("doc", "mark", "at")).alias("one")), "classes")
        copies = shared.join(classes.where(more), pair, "left_semi").select(
            "doc", "mark", F.greatest(F.lit(0), F.expr(f"at - least(first + {size}, {starts}) + 1")).alias("start"), F.expr(f"at - first + {length}").alias("end")
        )
        spans.append(written(copies, "spans"))
        discard(shared)
        if size == 1:
            discard(classes)
            break
        unlike = classes.groupBy("part", "first").count().where(more)
        open_ = written(classes.join(unlike, ["part", "first"], "left_semi").select("one.*", "first"), "open")
        discard(classes)
        parent, size = size, -(-size // DIVIDE)
    found = spans[0]
    for s in spans[1:]:
        found = found.unionByName(s)
    return found


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of strings that also start anywhere else.

    Returns doc_id, n_bytes, kept (the remaining bytes) and removed (start and end of
    each maximal removed run). ``docs`` has an integer doc_id and text; a null text
    counts as empty, and rows that repeat id and text are copies of each other like
    any others. An empty table gives an empty result; other columns are ignored.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, runs = [], []
            for raw, spans in zip(batch["raw"], batch["spans"], strict=True):
                if spans is None:
                    kept.append(raw)
                    runs.append([])
                    continue
                edges = np.zeros(len(raw) + 1, np.int32)
                np.add.at(edges, [s["start"] for s in spans], 1)
                np.add.at(edges, [min(s["end"], len(raw)) for s in spans], -1)
                gone = np.cumsum(edges)[:-1] > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
                runs.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["raw"].map(len), "kept": kept, "removed": runs})

    texts = _texts(docs)
    spans = repeats(docs, length).groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, ["doc", "mark"], "left").select("doc_id", "raw", "spans").mapInPandas(
        of, f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the documents table once repeated passages of 200 bytes or more are gone."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
