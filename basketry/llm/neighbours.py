"""Nearest vectors by inner product from a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in one of its
leaves. A query walks the tree best bin first with a priority queue. How many leaves
it opens is calibrated: visits widen until held-back vectors of the sample find
enough of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import written

#: Neighbours of a query, vectors the tree is fitted on, children of a node, and vectors of the sample that a leaf holds at most.
NEAREST, SAMPLE, CHILDREN, LEAF = 20, 20_000, 8, 64
#: Share of the true neighbours that held-back vectors must find, and vectors, and queries, of a leaf that a task compares at once.
RECALL, BLOCK = 0.97, 4096


@dataclass
class Tree:
    """Centroids of the children of each inner node, and their numbers: inner nodes from 0, leaves from -1 down."""

    longest: float
    centroids: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Vectors with one more component that makes them equally long, so that the nearest has the largest inner product."""
        norm = (x**2).sum(axis=1)
        return np.column_stack((x, np.sqrt(np.maximum(0, self.longest**2 - norm))))

    def grow(self, x: np.ndarray, rng: np.random.Generator) -> int:
        """Divide vectors by k-means until a leaf holds few; returns the number of their node."""
        if len(x) > LEAF:
            c = x[rng.choice(len(x), CHILDREN, replace=False)]
            for _ in range(12):
                own = ((c**2).sum(axis=1) - 2 * x @ c.T).argmin(axis=1)
                c = np.stack([x[own == k].mean(axis=0) if (own == k).any() else c[k] for k in range(CHILDREN)])
            own = ((c**2).sum(axis=1) - 2 * x @ c.T).argmin(axis=1)
            held = np.unique(own)
            if len(held) > 1:  # equal vectors cannot be divided
                node = len(self.children)
                self.centroids.append(c[held])
                self.children.append([])
                self.children[node] = [self.grow(x[own == k], rng) for k in held]
                return node
        self.leaves += 1
        return -self.leaves

    def file(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each lifted vector, from 0: the nearest child at every node."""
        at = np.zeros(len(x), np.int64) if self.children else np.full(len(x), -1)
        while (inner := np.unique(at[at >= 0])).size:
            for node in inner:
                rows, c = np.flatnonzero(at == node), self.centroids[node]
                at[rows] = np.array(self.children[node])[((c**2).sum(axis=1) - 2 * x[rows] @ c.T).argmin(axis=1)]
        return -1 - at

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from 0 in the order of a best-bin-first search."""
        queue = [(0.0, 0 if self.children else -1)]
        q = np.append(query, 0.0)
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for d, child in zip(((self.centroids[node] - q) ** 2).sum(axis=1).tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (d, child))


def fit(sample: np.ndarray, longest: float, recall: float = RECALL, nearest: int = NEAREST, seed: int = 5) -> Tree:
    """The tree of a sample, with the visits at which a part of it that was held back reaches ``recall``."""
    rng = np.random.default_rng(seed)
    tree = Tree(longest)
    asked = rng.permutation(len(sample))[: min(300, len(sample) // 5)]
    rest = np.delete(sample, asked, axis=0)
    lifted = tree.lifted(rest)
    tree.grow(lifted, rng)
    leaf = tree.file(lifted)
    needed = np.zeros(tree.leaves + 1)
    for q in sample[asked]:
        order = np.empty(tree.leaves, int)
        order[list(tree.walk(q))] = np.arange(tree.leaves)
        needed += np.bincount(order[leaf[np.argsort(-(rest @ q), kind="stable")[:nearest]]] + 1, minlength=tree.leaves + 1)
    reached = np.cumsum(needed) / max(1, needed.sum())
    tree.visits = max(1, int(np.argmax(reached >= recall))) if len(asked) else tree.leaves
    return tree


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): vectors in double precision, without those that are null, zero or hold a null or a non-finite component."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.coalesce(~bad & F.exists("v", lambda x: x != 0), F.lit(False))
    )


def deal(asking: DataFrame, index: DataFrame, wanted: np.ndarray, held: np.ndarray, block: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors (leaf, ticket) with block and part, so that each query meets each vector of its leaf once.

    ``wanted`` and ``held`` count the queries and the vectors of each leaf. About
    ``block`` rows of either side have the same leaf, block and part.
    """

    def blocks(counts: np.ndarray) -> Column:
        return F.element_at(F.array(*(F.lit(int(-(-c // block)) or 1) for c in counts)), F.col("leaf") + 1)

    def dealt(side: DataFrame, own: str, counts: np.ndarray, other: str, others: np.ndarray) -> DataFrame:
        one = F.pmod(F.xxhash64("ticket"), blocks(counts)).cast("int")
        return side.withColumn(own, one).withColumn(other, F.explode(F.sequence(F.lit(0), blocks(others) - 1))).drop("ticket")

    return dealt(asking, "part", wanted, "block", held), dealt(index, "block", held, "part", wanted)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, sample: int = SAMPLE, block: int = BLOCK
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the vectors with the largest inner products with each query.

    ``vectors`` and ``queries`` have vec_id and embedding, all of one length. A vector
    is no neighbour of its own id. Ties go to the smaller vec_id. Unusable vectors
    take no part; an empty table gives an empty result; other columns are ignored. A
    leaf with very many vectors or queries is searched in blocks of both by several tasks. Queries open
    more leaves if those they should open hold too few vectors.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    n, longest = rows.agg(F.count("*"), F.max(norm)).first()
    share = F.lit(min(1.0, sample / max(1, n)) * 1_000_000)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("tree")), F.lit(1_000_000)) < share).orderBy("vec_id").select("v")
    found = [r["v"] for r in drawn.limit(2 * sample).collect()]
    shared = spark.sparkContext.broadcast(fit(np.array(found), longest, nearest=nearest) if found else Tree(longest or 0.0))

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = shared.value
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(tree.lifted(np.stack(batch["v"]))))

    kind = vectors.schema["vec_id"].dataType.simpleString()
    ticket = F.monotonically_increasing_id().alias("ticket")
    index = written(rows.mapInPandas(filed, f"vec_id {kind}, v array<double>, leaf int").select("*", ticket), "index")
    held = np.zeros(shared.value.leaves + 1, np.int64)
    for r in index.groupBy("leaf").count().collect():  # one number for each leaf of the bounded tree
        held[r["leaf"]] = r["count"]
    sizes = spark.sparkContext.broadcast(held)

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, count = shared.value, sizes.value
        for batch in batches:
            opened = []
            for q in batch["v"]:
                seen, leaves = 0, []
                for k, leaf in enumerate(tree.walk(q)):
                    if k >= tree.visits and seen > 2 * nearest:
                        break
                    seen += count[leaf]
                    if count[leaf]:
                        leaves.append(leaf)
                opened.append(leaves)
            yield batch.assign(leaves=opened)

    def compared(key: tuple, asking: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(asking) or not len(own):
            return none
        own = own.sort_values("vec_id", na_position="last")
        x, ids, parts = np.stack(own["v"]), own["vec_id"].to_numpy(), [none]
        for q, v in zip(asking["vec_id"], asking["v"], strict=True):
            score = x @ v
            score[ids == q] = -np.inf
            best = np.argsort(-score, kind="stable")[:nearest]
            best = best[score[best] > -np.inf]
            parts.append(pd.DataFrame({"query_id": q, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(parts[1:])

    visits = written(usable(queries).mapInPandas(asked, f"vec_id {kind}, v array<double>, leaves array<int>").select("*", ticket), "visits")
    asking = visits.select("vec_id", "v", "ticket", F.explode("leaves").alias("leaf"))
    wanted = np.zeros_like(held)
    for r in asking.groupBy("leaf").count().collect():
        wanted[r["leaf"]] = r["count"]

    key = ["leaf", "block", "part"]
    asking, own = deal(asking, index, wanted, held, block)
    near = asking.groupBy(*key).cogroup(own.groupBy(*key)).applyInPandas(compared, f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the embeddings table, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
