"""Hard negatives against scores of all pairs, on small vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank string"


def expected(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    v = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    for a in np.flatnonzero(ids % 10 == 0):
        score = v @ v[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            for k, n in enumerate(fit[:3]):
                yield int(ids[a]), int(ids[p]), k + 1, int(ids[n]), int(score[p]), int(score[n])


def table(spark, rows):
    return spark.createDataFrame([(*r, 1.0, "r") for r in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("size, components", [(64, 2**21), (70, 300), (3, 2**21)])
def test_equal_to_scores_of_all_pairs(spark, size, components):
    """Half of the vectors are copies of one, so that many scores tie; anchors come in one block or in many."""
    rng = np.random.default_rng(size)
    v = rng.normal(size=(400, size)).round(2)
    v[::2] = v[0]
    v[1::4] += v[0]
    rows = [(i, x.tolist(), int(i // 3 % 4)) for i, x in enumerate(v)]
    odd = [
        (None, rows[0][1], 1), (1000, None, 1), (1010, rows[0][1], None), (1020, [None] * size, 1), (1030, [], 1),
        (1040, [float("nan")] * size, 1), (1050, [float("inf")] * size, 1), (1060, [1e30] * size, 1), rows[7], rows[10],
    ]
    got = hn.hard_negatives(hn.integer_vectors(table(spark, rows + odd)), F.col("vec_id") % 10 == 0, components=components)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_intervals_hold_the_inner_product():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(50, 100)), rng.normal(size=(80, 100)) * 30
    low, high = hn.Codes.of(x).interval(hn.Codes.of(y), 100)
    assert ((low <= x @ y.T) & (x @ y.T <= high)).all()
    assert (high - low).mean() < 0.25 * np.linalg.norm(x, axis=1).mean() * np.linalg.norm(y, axis=1).mean()


def test_tables_without_anchors_or_negatives(spark):
    for rows in ([], [(1, [1.0], 1)], [(10, [1.0], 1)], [(10, [1.0], 1), (11, [1.0], 1)], [(10, [0.0, 0.0], 1), (20, [-1.0], 1)]):
        got = hn.hard_negatives(hn.integer_vectors(table(spark, rows)), F.col("vec_id") % 10 == 0)
        assert got.count() == 0 and got.columns[0] == "anchor_id"
