"""Merkle proofs against a tree built in one place, on small rows made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from basketry.llm import manifest

SCHEMA = "doc_id long, source string, text string, index long, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """The top of a tree, and for each node its siblings before and after it, level by level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            start = k - k % fanout
            path.append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + fanout])))
        at = [k // fanout for k in at]
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def expected(rows, fanout):
    trees = {}
    for doc_id, source, text in rows:
        value = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text))
        trees.setdefault(source, []).append((doc_id is not None, doc_id, digest(value)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([node for _, _, node in sorted(trees[s])], fanout) for s in order}
    root, upper = climb([tops[s][0] for s in order], fanout)
    for source, above in zip(order, upper, strict=True):
        subroot, paths = tops[source]
        for (_, doc_id, node), path in zip(sorted(trees[source]), paths, strict=True):
            yield doc_id, node, subroot, root, digest("".join(a + b for a, b in path + above)), root, True


@pytest.mark.parametrize("fanout, height", [(2, 1), (3, 1), (2, 2), (16, 2)])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, height):
    """Most rows are of one source; trees end in full, partial and single runs."""
    rows = [(i, "hot", f"text {i}") for i in range(37)] + [(100 + i, "é", None) for i in range(9)]
    rows += [(200 + i, f"s{i}", "") for i in range(5)] + [(300, None, "x"), (301, None, "long " * 5000), (302, "", "x")]
    docs = spark.createDataFrame([(*r, 7, "t") for r in rows], SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", manifest.leaf(F.col("doc_id"), F.col("text"))).withColumn("current", F.col("leaf"))
    got = sorted(tuple(r) for r in manifest.proved(leaves, fanout, height).collect())
    assert got == sorted(expected(rows, fanout))


def test_changed_rows_fail_and_repeated_rows_stay(spark):
    rows = [(1, "a", "Text"), (1, "a", "Text"), (1, "a", "other"), (None, "a", "x"), (None, None, None)]
    docs = spark.createDataFrame([(*r, 7, "t") for r in rows], SCHEMA)
    leaf = manifest.leaf(F.col("doc_id"), F.col("text"))
    now = manifest.leaf(F.col("doc_id"), F.lower("text"))
    got = manifest.proved(docs.withColumn("leaf", leaf).withColumn("current", now)).collect()
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    assert sorted(r.verified for r in got) == [False, False, True, True, True]
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("")).withColumn("current", F.lit(""))
    assert manifest.proved(docs).count() == 0
