"""Linear classifiers of a whole grid fitted side by side.

A fit goes over the rows once for each step of its solver. The points of a grid differ only in
their penalties and weights, so every pass here serves all of them: a task multiplies its rows
with a matrix of one column per point, and only sums of that shape leave it.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

# Tasks use functions of this module, also on executors that don't have the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that are multiplied at a time, and steps that a solver remembers.
ROWS_AT_ONCE, MEMORY = 1000, 10
#: Relative change of the loss, over ``MEMORY`` steps here, at which a linear model has converged.
TOLERANCE = 1e-4
SCORES = "split int, point int, label double, prob double, weight double"


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.select("label", vector_to_array("features").alias("x"), "weight")


def row_blocks(rows: DataFrame) -> RDD:
    """(labels, matrix, weights) of up to ``ROWS_AT_ONCE`` rows each, dealt out to all cores in an order that is the same in every run."""
    row = ["label", "x", "weight"]
    rows = _vectors(rows).repartition(rows.sparkSession.sparkContext.defaultParallelism, *row).sortWithinPartitions(*row)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[i:i + ROWS_AT_ONCE]
                y, w = (part[c].to_numpy(float).tobytes() for c in ("label", "weight"))
                yield pd.DataFrame({"y": [y], "x": [np.vstack(part["x"].to_numpy()).tobytes()], "w": [w]})

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y = np.frombuffer(row.y)
        return y, np.frombuffer(row.x).reshape(len(y), -1), np.frombuffer(row.w)

    return rows.mapInPandas(pack, "y binary, x binary, w binary").rdd.map(unpack)


def _sums(rdd: RDD, of: Callable) -> tuple:
    """Sums of the arrays that ``of`` returns for each block."""
    return rdd.map(of).treeReduce(lambda a, b: tuple(map(operator.add, a, b)))


def probability(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * margin))


def minimised(evaluate: Callable, start: np.ndarray, l1: np.ndarray, l2: np.ndarray, steps: int = 100, tolerance: float = TOLERANCE) -> np.ndarray:
    """Weights with the least loss and penalty for each column, by limited-memory quasi-Newton steps.

    ``evaluate(weights, columns)`` returns losses and gradients of some columns. The last weight is
    the intercept and has no penalty. Where l1 is above 0, a step doesn't cross zero (OWL-QN).
    """
    free = np.ones((len(start), 1))
    free[-1] = 0.0

    def measured(w: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        loss, slope = evaluate(w, at)
        return loss + (free * (l1[at] * np.abs(w) + l2[at] / 2 * w * w)).sum(0), slope + free * l2[at] * w

    w, live = start.copy(), np.arange(start.shape[1])
    value, slope = measured(w, live)
    size, history, values, stuck = np.ones(len(live)), [], [], np.zeros(len(live), dtype=bool)
    for step in range(steps):
        x, g, lasso = w[:, live], slope[:, live], free * l1[live]
        down = np.where(x != 0, g + lasso * np.sign(x), np.sign(g) * np.maximum(np.abs(g) - lasso, 0.0))
        way, used = down.copy(), []
        for s, d, r in reversed(history):
            a = r[live] * (s[:, live] * way).sum(0)
            way -= a * d[:, live]
            used.append(a)
        way *= size[live]
        for (s, d, r), a in zip(history, reversed(used), strict=True):
            way += s[:, live] * (a - r[live] * (d[:, live] * way).sum(0))
        way = -np.where((way * down > 0) | (lasso == 0), way, 0.0)
        way = np.where((way * down).sum(0) < 0, way, -down)
        length = np.ones(len(live)) if step else 1.0 / np.maximum(np.sqrt((down * down).sum(0)), 1.0)
        side = np.where(x != 0, np.sign(x), -np.sign(down))
        values = [*values, value.copy()][-MEMORY:]
        old_w, old_slope, open_ = w.copy(), slope.copy(), np.arange(len(live))
        for _ in range(15):
            new = x[:, open_] + length[open_] * way[:, open_]
            new = np.where((lasso[:, open_] > 0) & (new * side[:, open_] <= 0), 0.0, new)
            v, g_new = measured(new, live[open_])
            good = v <= value[live[open_]] + 1e-4 * (down[:, open_] * (new - x[:, open_])).sum(0)
            at = live[open_[good]]
            w[:, at], slope[:, at], value[at] = new[:, good], g_new[:, good], v[good]
            open_ = open_[~good]
            length[open_] *= 0.4
            if not len(open_):
                break
        moved, turned = w - old_w, slope - old_slope
        bend = (moved * turned).sum(0)
        known = bend > 1e-12
        size = np.where(known, bend / np.maximum((turned * turned).sum(0), 1e-300), size)
        history = [*history, (moved, turned, np.where(known, 1.0 / np.where(known, bend, 1.0), 0.0))][-MEMORY:]
        settled = (len(values) == MEMORY) & (values[0] - value <= tolerance * np.abs(value))
        # A column that finds no better weights forgets its steps and tries the steepest way once.
        still = values[-1] <= value
        live = live[~(settled | (still & stuck))[live]]
        stuck, size = still, np.where(still, 1.0, size)
        history = [(s, d, np.where(still, 0.0, r)) for s, d, r in history]
        if not len(live):
            break
    return w


def polynomial_terms(x: np.ndarray, degree: int) -> np.ndarray:
    """The rows of ``x`` with the terms of Spark's ``PolynomialExpansion`` of degree 1 or 2, in its order."""
    if degree == 1:
        return x
    columns, place = np.ascontiguousarray(x.T), 0
    terms = np.empty((len(columns) * (len(columns) + 3) // 2, len(x)))
    for j, column in enumerate(columns):
        terms[place] = column
        np.multiply(columns[:j + 1], column, out=terms[place + 1:place + j + 2])
        place += j + 2
    return terms.T


def _scales(blocks: RDD, degree: int = 1) -> tuple[float, np.ndarray]:
    """The weight of all rows, and what brings each term to standard deviation 1; constant ones become 0."""

    def part(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple:
        x = polynomial_terms(block[1], degree)
        return block[2].sum(), block[2] @ x, block[2] @ (x * x)

    n, total, squares = _sums(blocks, part)
    spread = np.sqrt(np.maximum(squares - total * total / n, 0.0) / max(n - 1, 1))
    return n, np.where(spread > 0, 1.0 / np.where(spread > 0, spread, 1.0), 0.0)[:, None]


def fitted_weights(rows: DataFrame, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Weights of the features, and the intercept as last row, with one column for each pair of penalties.

    A penalty is l1 |w| + l2 / 2 |w|^2 for features of standard deviation 1, as in Spark's logistic regression.
    """
    blocks = row_blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
    n, scale = _scales(blocks)

    def evaluate(w: np.ndarray, _columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, last = scale * w[:-1], w[-1]

        def part(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple:
            y, x, weight = block[0][:, None], block[1], block[2]
            margin = x @ inner + last
            slope = weight[:, None] * (probability(margin) - y)
            return weight @ (np.logaddexp(0.0, margin) - y * margin), x.T @ slope, slope.sum(0)

        loss, slope, last_slope = _sums(blocks, part)
        return loss / n, np.vstack([scale * slope, last_slope]) / n

    w = minimised(evaluate, np.zeros((len(scale) + 1, len(l1))), l1, l2)
    blocks.unpersist()
    return np.vstack([scale * w[:-1], w[-1:]])


def margin_weights(rows: DataFrame, penalties: np.ndarray, degree: int = 1) -> np.ndarray:
    """Weights of the polynomial terms, and the intercept as last row, of calibrated support vector machines.

    Each column of ``penalties`` is one machine: its hinge loss has a penalty of p / 2 w^2 for each
    term. A logistic regression of the label on the margin is part of the weights, so their
    logistic function is the probability. Terms are made anew in each pass: there are too many to keep.
    """
    blocks = row_blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
    n, scale = _scales(blocks, degree)
    held, none = penalties * scale * scale, np.zeros(penalties.shape[1])

    def hinge(w: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, last = scale * w[:-1], w[-1]

        def part(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple:
            side, x, weight = 2.0 * block[0][:, None] - 1.0, polynomial_terms(block[1], degree), block[2]
            short = np.maximum(1.0 - side * (x @ inner + last), 0.0)
            slope = -weight[:, None] * side * (short > 0)
            return weight @ short, x.T @ slope, slope.sum(0)

        loss, slope, last_slope = _sums(blocks, part)
        pull = held[:, columns] * w[:-1]
        return loss / n + (pull * w[:-1]).sum(0) / 2, np.vstack([scale * slope / n + pull, last_slope / n])

    w = minimised(hinge, np.zeros((len(scale) + 1, len(none))), none, none)
    inner, last = scale * w[:-1], w[-1]
    margins = blocks.map(lambda b: (b[0][:, None], polynomial_terms(b[1], degree) @ inner + last, b[2])).persist(StorageLevel.MEMORY_AND_DISK)

    def logistic(v: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def part(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple:
            y, x, weight = block[0], block[1][:, columns], block[2]
            margin = v[0] * x + v[1]
            slope = weight[:, None] * (probability(margin) - y)
            return weight @ (np.logaddexp(0.0, margin) - y * margin), (slope * x).sum(0), slope.sum(0)

        loss, *slopes = _sums(margins, part)
        return loss / n, np.vstack(slopes) / n

    v = minimised(logistic, np.zeros((2, len(none))), none, none)
    margins.unpersist()
    blocks.unpersist()
    return np.vstack([inner * v[0], last * v[0] + v[1]])


def probabilities(weights: np.ndarray, degree: int = 1) -> Callable[[pd.Series], np.ndarray]:
    """A function from feature vectors to one row of probabilities each, with a column for each column of ``weights``."""

    def score(x: pd.Series) -> np.ndarray:
        parts = (np.vstack(x[i:i + ROWS_AT_ONCE].to_numpy()) for i in range(0, len(x), ROWS_AT_ONCE))
        found = [probability(polynomial_terms(part, degree) @ weights[:-1] + weights[-1]) for part in parts]
        return np.vstack([np.empty((0, weights.shape[1])), *found])

    return score


def point_scores(split: int, rows: DataFrame, weights: np.ndarray, points: Sequence[int] | None = None, degree: int = 1) -> DataFrame:
    """(split, point, label, prob, weight) of every row for every column of ``weights``, which are those of ``points`` (all, if not given)."""
    places = np.array(range(weights.shape[1]) if points is None else points, dtype="int32")
    scores = probabilities(weights, degree)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch[i:i + ROWS_AT_ONCE]
                yield pd.DataFrame({
                    "split": np.int32(split), "point": np.tile(places, len(part)),
                    "label": np.repeat(part["label"].to_numpy(float), len(places)), "prob": scores(part["x"]).ravel(),
                    "weight": np.repeat(part["weight"].to_numpy(float), len(places)),
                })

    return _vectors(rows).mapInPandas(score, SCORES)
