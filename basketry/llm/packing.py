"""Pack tokenised documents into few sequences of fixed length by a grouping genetic algorithm.

Pieces are dealt into shards. Several islands evolve packings of each shard on
their own; then their elites migrate to one population per shard, which evolves
on, and its best packing is used. Crossover puts whole well-filled sequences of
one parent into the other, removes the sequences that hold the same pieces, and
lets best fit place the pieces that this displaces.
"""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import written

#: Tokens of a sequence, pieces of a shard, islands of a shard, packings of an island, and crossovers of a population.
LENGTH, SHARD, ISLANDS, POPULATION, CROSSOVERS = 2048, 2000, 3, 4, 10
#: How the vocabulary's byte-level encoding splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = b"\0\0\0\0"
#: The text that the vocabulary gives an id of its own, and that id.
_SPECIAL, _SPECIAL_ID = "<|endoftext|>", np.array([50256], "<u4").tobytes()


class Encoder(dict):
    """Token ids (unsigned little-endian 32-bit) of whole texts, remembering those of frequent words.

    A text may be cut before any space that a visible character follows, as the
    encoding never merges across it. Texts with other spaces are encoded whole.
    The special token is one id wherever it stands, and the parts around it are
    texts of their own.
    """

    def __init__(self, ranks: str, words: int = 300_000):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder, self.words = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={}), words

    def ids(self, text: str) -> bytes:
        return np.array(self.coder.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("a space before white space is no place to cut")
        ids = self.ids(f" {word}")
        if len(self) < self.words and len(word) < 40:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return _SPECIAL_ID.join(map(self.plain, text.split(_SPECIAL)))

    def plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.ids(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return self.ids(text)


@cache
def encoder(ranks: str) -> Encoder:
    """The encoder of a vocabulary file, one for each Python worker."""
    return Encoder(ranks)


def pieces(docs: DataFrame, tokenizers: str, length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and a closing 0, cut only if longer than ``length``.

    All pieces of a cut document are full but the first. A null text counts as empty.
    With ``with_ids``, ``ids`` holds the token ids of the piece as unsigned little-endian 32-bit numbers.
    """
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks).encode
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + _END
                n = len(ids) // 4
                ends = range((n - 1) % length + 1, n + 1, length)
                for k, end in enumerate(ends):
                    start = max(0, end - length)
                    own = ids[4 * start : 4 * end]
                    out.append((doc, k, start, end - start, zlib.crc32(own), *([own] if with_ids else [])))
            yield pd.DataFrame(out, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(of, f"{schema}, ids binary" if with_ids else schema)


def best_fit(bins: list[list[int]], items: list[int], size: list[int], length: int) -> list[list[int]]:
    """Put each item in turn where it leaves the least room, or into a new bin."""
    room: list[list[int]] = [[] for _ in range(length + 1)]
    some = 0  # bit r is set while a bin has r left
    for b in range(len(bins)):
        r = length - sum(size[i] for i in bins[b])
        room[r].append(b)
        some |= 1 << r
    for i in items:
        fits = some >> size[i]
        if fits:
            r = size[i] + (fits & -fits).bit_length() - 1
            b = room[r].pop()
            if not room[r]:
                some ^= 1 << r
            bins[b].append(i)
        else:
            r, b = length, len(bins)
            bins.append([i])
        room[r - size[i]].append(b)
        some |= 1 << (r - size[i])
    return bins


def fitness(bins: list[list[int]], size: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones beside emptier ones, which the next crossover can clear."""
    return -len(bins), sum(sum(size[i] for i in b) ** 2 for b in bins)


def crossover(giver: list[list[int]], taker: list[list[int]], size: list[int], length: int, rng: random.Random) -> list[list[int]]:
    """``taker`` with some of the fullest bins of ``giver``."""
    fullest = sorted(giver, key=lambda b: -sum(size[i] for i in b))[: max(1, len(giver) // 2)]
    given = rng.sample(fullest, max(1, len(fullest) // 2))
    inside = {i for b in given for i in b}
    kept, displaced = [list(b) for b in given], []
    for b in taker:
        if inside.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in inside]
    return best_fit(kept, sorted(displaced, key=lambda i: -size[i]), size, length)


def evolve(population: list[list[list[int]]], size: list[int], length: int, crossovers: int, rng: random.Random) -> list[list[int]]:
    """The best packing after some crossovers, each of which replaces the worst packing if it is better.

    It ends early once no packing could have fewer bins.
    """
    ranked = sorted(((fitness(p, size), p) for p in population), key=lambda x: x[0], reverse=True)
    least = -(-sum(size) // length)
    for _ in range(crossovers if len(ranked) > 1 else 0):
        if -ranked[0][0][0] <= least:
            break
        a, b = rng.sample(range(len(ranked)), 2)
        child = crossover(ranked[a][1], ranked[b][1], size, length, rng)
        if (found := fitness(child, size)) > ranked[-1][0]:
            ranked[-1] = found, child
            ranked.sort(key=lambda x: x[0], reverse=True)
    return ranked[0][1]


def pack(parts: DataFrame, length: int = LENGTH, shard: int = SHARD, islands: int = ISLANDS) -> DataFrame:
    """``parts`` (with length, each at most ``length``) with sequence_id and offset.

    Offsets run without gaps from 0 in every sequence. ``parts`` must give the same
    rows in the same order when it is read again, as a written table does.
    """
    rows = parts.withColumn("ticket", F.monotonically_increasing_id())
    full = rows.where(F.col("length") == length).select("*", (-1 - F.col("ticket")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_ = rows.where(F.col("length") < length)
    shards = max(1, -(-open_.count() // shard))
    dealt = open_.withColumn("shard", F.pmod(F.xxhash64("ticket"), F.lit(shards)))

    def first(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rng = random.Random(f"{key}")
        group = group.sort_values("ticket")
        size = group["length"].tolist()
        population = []
        for k in range(POPULATION):  # decreasing sizes, more and more out of order
            order = sorted(range(len(size)), key=lambda i: -size[i] * (1 + 0.1 * k * rng.random()))
            population.append(best_fit([], order, size, length))
        best = evolve(population, size, length, CROSSOVERS, rng)
        place = np.empty(len(size), np.int32)
        for b, items in enumerate(best):
            place[items] = b
        return pd.DataFrame({"shard": key[0], "island": key[1], "ticket": group["ticket"], "length": group["length"], "bin": place})

    def last(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["island", "ticket"])
        elites = []
        for _, own in group.groupby("island"):
            bins: list[list[int]] = [[] for _ in range(own["bin"].max() + 1)]
            for i, b in enumerate(own["bin"].tolist()):
                bins[b].append(i)
            elites.append(bins)
        size = own["length"].tolist()
        best = evolve(elites, size, length, CROSSOVERS, random.Random(f"{key}"))
        found = [(i, key[0] << 32 | b, at) for b, items in enumerate(best) for i, at in zip(items, np.cumsum([0] + [size[i] for i in items]), strict=False)]
        index, sequence, offset = map(list, zip(*found, strict=True))
        return pd.DataFrame({"ticket": own["ticket"].to_numpy()[index], "sequence_id": sequence, "offset": offset})

    elite = (
        dealt.select("shard", "ticket", "length", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
        .groupBy("shard", "island")
        .applyInPandas(first, "shard long, island int, ticket long, length long, bin int")
    )
    placed = elite.groupBy("shard").applyInPandas(last, "ticket long, sequence_id long, offset long")
    return full.unionByName(open_.join(placed, "ticket")).drop("ticket")


def pack_documents(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset; its token ids too with ``with_ids``.

    ``tokenizers`` is the folder of the vocabulary files, by default that of the
    TOKENIZER_DIR variable. Null and empty texts are one token, the closing 0.
    Repeated rows are packed as often as they occur. An empty table gives an empty
    result; other columns are ignored.
    """
    return pack(written(pieces(docs, tokenizers or os.environ["TOKENIZER_DIR"], with_ids=with_ids), "pieces"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the documents table."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
