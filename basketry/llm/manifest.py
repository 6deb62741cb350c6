"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that leads to it.

The leaves of a source lie in partitions of equal, aligned size. Each partition hashes
its own leaves up to one node. Then partitions swap nodes as in a butterfly network: in
each round one partition of each of up to ``FANOUT`` neighbouring subtrees meet, and all
of them hash the node above. So every partition ends with the upper part of its proofs,
and nothing has to be handed down the tree again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import written

#: Children of a node, and levels of the tree inside one partition.
FANOUT, HEIGHT = 16, 2
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """SHA-256 of values in order, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 within their ``tree``, and ``count``, the rows of that tree.

    Rows are dealt by range, so a tree with most of all rows lies in many partitions;
    their sizes give the place at which each part of a tree begins.
    """
    keys = ["tree", *order]
    rows = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = written(parts.select("tree", "part", (F.col("first") - before).alias("zero"), F.sum("n").over(tree).alias("count")), "parts")
    return rows.join(parts, ["tree", "part"]).withColumn("index", F.col("at") - F.col("zero")).drop("at", "part", "zero")


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """Swap the nodes (tree, index, count, node) of each tree round by round until each row has the top of its tree.

    Adds ``left`` and ``right``: for every level the nodes before and after its own, as text. In
    round r, partitions of equal place within the subtrees of fanout^r meet. The last
    subtree of a tree may have fewer partitions; each of them then stands in for missing ones.
    """
    none = F.array().cast("array<string>")
    nodes = written(nodes.select("tree", "index", "count", "node", none.alias("left"), none.alias("right")), "nodes")
    largest = nodes.agg(F.max("count")).first()[0] or 0
    span = 1
    while span < largest:
        subtree, place = F.expr(f"index div {span}"), F.col("index") % span
        members = F.least(F.lit(span), F.col("count") - subtree * span)
        places = F.when(subtree % fanout == 0, members).otherwise(span)
        meeting = Window.partitionBy("tree", F.expr(f"index div {span * fanout}"), "seat")
        run = F.sort_array(F.collect_list(F.struct(subtree.alias("nth"), "node")).over(meeting))

        def text(keep, nodes="run"):
            return F.array_join(F.transform(F.filter(nodes, keep), lambda x: x["node"]), "")

        own = subtree
        level = (
            nodes.withColumn("seat", F.explode(F.sequence(place, places - 1, members)))
            .withColumn("run", run)
            .where(F.col("seat") == place)
        )
        open_ = F.col("count") > span
        nodes = written(
            level.select(
                "tree", "index", "count",
                F.when(open_, F.sha2(text(lambda x: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
                F.when(open_, F.array_append("left", text(lambda x: x["nth"] < own))).otherwise(F.col("left")).alias("left"),
                F.when(open_, F.array_append("right", text(lambda x: x["nth"] > own))).otherwise(F.col("right")).alias("right"),
            ),
            "nodes",
        )
        span *= fanout
    return nodes


def levels(leaves: list[str], count: int, fanout: int, height: int) -> list[list[str]]:
    """The levels above some of the ``count`` leaves of a tree: up to its top if they are all, else ``height`` of them."""
    out = [leaves]
    while len(out[-1]) > 1 if count <= fanout**height else len(out) <= height:
        out.append([digest("".join(out[-1][i : i + fanout])) for i in range(0, len(out[-1]), fanout)])
    return out


def proved(rows: DataFrame, fanout: int = FANOUT, height: int = HEIGHT) -> DataFrame:
    """Prove ``rows`` (doc_id, source, leaf, current) against the tree over all leaves.

    The leaves of a source, in the order of doc_id, are hashed in runs of ``fanout`` until
    one node, the subroot, remains; the subroots, in the order of their source (null
    first), are hashed to the root in the same way. ``current`` is the leaf of the row as it
    is now; folded with the recorded proof it gives the root only if nothing changed.

    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of all siblings from the leaf up),
    folded_root and verified, one row for each input row. Rows of one doc_id are ordered
    by their leaf. An empty table gives an empty result; other columns are ignored.
    """
    size = fanout**height
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = numbered(rows.select(tree.alias("tree"), "doc_id", "leaf", "current"), "doc_id", "leaf", "current")
    leaves = leaves.withColumn("block", F.expr(f"index div {size}"))

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        node = levels(block.sort_values("index")["leaf"].tolist(), first["count"], fanout, height)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "index": [first["block"]], "count": [-(-first["count"] // size)], "node": [node]})

    blocks = leaves.groupBy("tree", "block").applyInPandas(top, "tree string, index long, count long, node string")
    blocks = exchanged(blocks, fanout)
    roots = blocks.where("index = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    sources = numbered(roots, "name")
    upper = exchanged(sources, fanout).withColumnsRenamed({"node": "root", "left": "before", "right": "after"}).drop("tree", "count")
    sources = written(sources.select("name", "index").join(upper, "index").drop("index"), "sources")
    above = blocks.join(sources, F.col("tree") == F.col("name")).select(
        "tree", F.col("index").alias("block"), F.concat("left", "before").alias("left"), F.concat("right", "after").alias("right"),
        F.col("node").alias("subroot"), "root",
    )

    def folded(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("index"), above.iloc[0]
        below = levels(block["leaf"].tolist(), block["count"].iloc[0], fanout, height)[:-1]
        upper = list(zip(above["left"], above["right"], strict=True))
        proofs, tops = [], []
        for place, node in enumerate(block["current"]):
            path = []
            for nodes in below:
                start = place - place % fanout
                path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + fanout])))
                place //= fanout
            path += upper
            for left, right in path:
                node = digest(left + node + right)
            proofs.append(digest("".join(left + right for left, right in path)))
            tops.append(node)
        out = block[["doc_id", "leaf"]].assign(subroot=above["subroot"], root=above["root"], proof_sha256=proofs, folded_root=tops)
        return out.assign(verified=out["folded_root"] == above["root"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    key = ["tree", "block"]
    return leaves.groupBy(*key).cogroup(above.groupBy(*key)).applyInPandas(folded, schema)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of the documents table, and whether they still hold once the capitals of every fifth text are lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    damaged = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    now = F.when(damaged, leaf(*before, lowered))
    rows = docs.select("doc_id", "source", leaf(*before, F.col("text")).alias("leaf"), now.alias("current"))
    return proved(rows.withColumn("current", F.coalesce("current", "leaf")))
