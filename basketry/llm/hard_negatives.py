"""Hard negatives: rows of other labels that score nearly as high with an anchor as rows of its own label.

Every vector is rotated at random and stored as one-bit codes: the signs of its
components, then the signs of what that code leaves, and so on, each with its
alignment to the vector. Differing bits of two codes give an estimate of the
inner product, and the Cauchy-Schwarz inequality on what the codes leave an interval
that surely holds it. Only rows whose interval can reach the best are scored, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import written

#: One-bit codes of a vector, components of the anchors that are broadcast at once, and pairs that a task compares at once.
CODES, COMPONENTS, PAIRS = 5, 2**21, 2**18
#: Largest magnitude of an integer component, so that inner products fit 64 bits.
LARGEST = 2**24
NONE = -(2**62)

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Codes:
    """One-bit codes of vectors (row, code, word), their alignments (row, code), lengths, and the lengths of what they leave."""

    bits: np.ndarray
    aligned: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, v: np.ndarray, codes: int = CODES) -> Codes:
        size = v.shape[1]
        x = v @ np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]
        rest, step, signs = x, np.abs(x).max(axis=1, keepdims=True) / 2, []
        for _ in range(codes):
            signs.append(np.where(rest >= 0, 1.0, -1.0))
            rest, step = rest - signs[-1] * step, step / 2
        signs = np.stack(signs, 1)
        # The weights that bring the codes closest to the vector; codes may repeat each other.
        aligned = (np.linalg.pinv(signs @ signs.transpose(0, 2, 1), hermitian=True) @ signs @ x[:, :, None])[:, :, 0]
        rest = x - (aligned[:, None] @ signs)[:, 0]
        bits = np.packbits(np.pad(signs > 0, ((0, 0), (0, 0), (0, -size % 64))), axis=2).view(np.uint64)
        return cls(bits, aligned, np.linalg.norm(x, axis=1), np.linalg.norm(rest, axis=1))

    def __getitem__(self, rows: slice) -> Codes:
        return Codes(self.bits[rows], self.aligned[rows], self.length[rows], self.rest[rows])

    def interval(self, other: Codes, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each vector with each of ``other``."""
        middle = np.zeros((len(self.length), len(other.length)))
        for i, j in product(range(self.bits.shape[1]), range(other.bits.shape[1])):
            differing = np.bitwise_count(self.bits[:, None, i] ^ other.bits[None, :, j]).sum(axis=2, dtype=np.int32)
            middle += self.aligned[:, None, i] * other.aligned[None, :, j] * (size - 2 * differing)
        rounding = 1e-9 * self.length[:, None] * other.length + 1e-6
        far = self.length[:, None] * other.rest + self.rest[:, None] * (other.length + other.rest) + rounding
        return middle - far, middle + far


@dataclass
class Wanted:
    """Anchors, and for each wish the place of its anchor and the scores it allows; wishes are in the order of their anchors."""

    ids: np.ndarray
    labels: np.ndarray
    v: np.ndarray
    codes: Codes
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


def best_rows(index: DataFrame, wanted: Wanted, own_label: bool, most: int) -> DataFrame:
    """(wish, vec_id, score, rank): the ``most`` highest-scoring rows of the anchor's label, or of others, within the scores of each wish."""
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = shared.value
        score, found = np.full((len(w.owner), most), NONE), np.zeros((len(w.owner), most), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 4096):
                rows = batch[start : start + 4096]
                v, ids, labels = np.stack(rows["v"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                words = np.stack(rows["bits"]).view(np.uint64).reshape(len(rows), w.codes.bits.shape[1], -1)
                codes = Codes(words, np.stack(rows["aligned"]), rows["length"].to_numpy(), rows["rest"].to_numpy())
                step = max(1, PAIRS * len(w.ids) // len(w.owner) // len(rows))
                for a in range(0, len(w.ids), step):
                    low, high = w.codes[a : a + step].interval(codes, v.shape[1])
                    first, last = np.searchsorted(w.owner, (a, a + step))
                    wish = np.arange(first, last)
                    at = w.owner[wish]
                    fit = ((w.labels[at, None] == labels) == own_label) & (w.ids[at, None] != ids)
                    low, high = low[at - a], high[at - a]
                    sure = np.where(fit & (low >= w.low[wish, None]) & (high <= w.high[wish, None]), low, NONE)
                    least = np.maximum(w.low[wish], score[wish, -1])
                    if len(rows) >= most:
                        least = np.maximum(least, np.partition(sure, -most, axis=1)[:, -most])
                    i, j = np.nonzero(fit & (high >= least[:, None]) & (low <= w.high[wish, None]))
                    exact = np.einsum("ij,ij->i", w.v[at[i]], v[j])
                    good = (exact >= w.low[wish[i]]) & (exact <= w.high[wish[i]])
                    # The best so far and the new ones, best first within each wish.
                    every = np.concatenate((np.repeat(wish, most), wish[i[good]]))
                    points = np.concatenate((score[wish].ravel(), exact[good]))
                    named = np.concatenate((found[wish].ravel(), ids[j[good]]))
                    order = np.lexsort((named, -points, every))
                    every, points, named = every[order], points[order], named[order]
                    nth = np.arange(len(every)) - np.searchsorted(every, every)
                    top = nth < most
                    score[every[top], nth[top]], found[every[top], nth[top]] = points[top], named[top]
        wish, nth = np.nonzero(score > NONE)
        yield pd.DataFrame({"wish": wish, "vec_id": found[wish, nth], "score": score[wish, nth]})

    best = Window.partitionBy("wish").orderBy(F.desc("score"), "vec_id")
    rows = index.mapInPandas(searched, "wish long, vec_id long, score long")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, v): components times ``scale``, rounded down, of the rows that can take part.

    Left out are rows with a null id, label or vector, or with a component that is null,
    not finite or beyond ``LARGEST`` once scaled. Of rows that share an id one stays, that of
    the smallest label, then vector.
    """
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale > LARGEST))
    rows = vectors.where(~bad & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0))
    one = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("v")).alias("row"))
    return one.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.v")


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, largest: int = 95, components: int = COMPONENTS
) -> DataFrame:
    """The hardest negatives of every pair of an anchor and a positive.

    ``vectors`` are those of ``integer_vectors``; shorter ones count as filled up with zeros.
    ``anchors`` is a condition on them. The positives of an anchor are its ``positives``
    highest-scoring other rows of the same label; the negatives of such a pair are the
    ``negatives`` highest-scoring rows of other labels that reach from ``least`` to
    ``largest`` hundredths of the positive's score. Ties go to the smaller id. Pairs without a
    negative give no row, an empty table an empty result; other columns are ignored.

    Anchors are broadcast in blocks of bounded size, and each block meets all rows.
    """
    spark = vectors.sparkSession
    rows = written(vectors.select("vec_id", "label", "v"), "vectors")
    size, asking = rows.agg(F.max(F.size("v")), F.count_if(anchors)).first()
    if not asking:
        return spark.createDataFrame([], MINED)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch[start : start + 1024]
                c = Codes.of(np.stack(part["v"]).astype(float))
                bits = list(c.bits.reshape(len(part), -1).view(np.int64))
                yield part.assign(bits=bits, aligned=list(c.aligned), length=c.length, rest=c.rest)

    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), size - F.size("v")))
    rows = rows.withColumn("v", filled)
    stored = "vec_id long, label long, v array<long>, bits array<long>, aligned array<double>, length double, rest double"
    index = written(rows.mapInPandas(coded, stored), "codes")

    blocks, mined = -(-asking * size // components), []
    for block in range(blocks):
        own = rows.where(anchors & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
        if own.empty:
            continue
        ids, labels, v = own["vec_id"].to_numpy(), own["label"].to_numpy(), np.stack(own["v"])
        codes, every = Codes.of(v.astype(float)), np.arange(len(own))
        any_score = Wanted(ids, labels, v, codes, every, np.full(len(own), NONE), np.full(len(own), -NONE))
        pairs = best_rows(index, any_score, True, positives).orderBy("wish", "rank").toPandas()
        if pairs.empty:
            continue
        score = pairs["score"].to_numpy()
        near = Wanted(ids, labels, v, codes, pairs["wish"].to_numpy(), -(-least * score // 100), largest * score // 100)
        named = pd.DataFrame({"wish": pairs.index, "anchor_id": ids[pairs["wish"]], "positive_id": pairs["vec_id"], "positive_score": score})
        mined.append(
            best_rows(index, near, False, negatives)
            .join(F.broadcast(spark.createDataFrame(named)), "wish")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    out = spark.createDataFrame([], MINED)
    for part in mined:
        out = out.unionByName(part)
    return out


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth row of the embeddings table; the labels of every seventh row are moved on by one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(integer_vectors(vectors.select("vec_id", "embedding", label.alias("label"))), F.col("vec_id") % 50 == 0)
