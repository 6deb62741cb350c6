"""Purchase classifiers with Spark ML: families, hold-out tuning, cross-validation and whole models.

A family names a grid of parameters and the Spark ML stages of one point of it. Every
family is tuned the same way: each point is fitted on the 'fit' training rows and
measured on the 'holdout' rows, the best one (first in grid order on ties) is fitted again
on all training rows. Points of the elastic net are fitted together
(``operators.linear``), other points from a small thread pool, so Spark runs several fits at
once. The scores of all points are measured in one grouped pass.

Features depend on the customer and the product, so a product that a customer orders again
and again gives equal rows. Where a family can weigh rows, equal ones are fitted and measured
as one row that weighs as much as they do together.

A tuned model holds all it takes to score rows of the modelling table, scaling and
calibration included, and is saved and loaded as one Spark ML pipeline.
"""

from __future__ import annotations

import functools
import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, Normalizer, PolynomialExpansion, SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import order_hash
from basketry.operators import evaluation as ev
from basketry.operators import linear
from basketry.operators.linear import TOLERANCE
from basketry.operators.modelling import scaling_stats
from basketry.operators.ordering import global_row_number
from basketry.session import checkpoint_root, discard, stage_folder, written
from basketry.sources.runs import StoredRun

ROW_ID = ("key", "product_id")


def _frange(lo: float, hi: float, n: int) -> list[float]:
    return [round(lo + (hi - lo) * i / (n - 1), 10) for i in range(n)]


# Tuning grids of each model.
GBT_GRID = {
    "rounds": list(range(150, 501, 10)),
    "learning_rate": [0.1, 0.2, 0.4, 0.6, 0.8, 1.0],
    "depth": [2, 4, 6, 8, 10],
}
MLP_GRID = {"hidden": list(range(1, 11)), "decay": [0.0]}
MLP_MAX_ITER = 2000
ELASTICNET_GRID = {"alpha": [0.0, 0.1, 0.2, 0.4, 0.6, 0.8, 1.0], "lambda": _frange(0.01, 0.2, 50)}
SVM_POLY_GRID = {"degree": [1, 2], "scale": [0.01, 0.005], "cost": [2.0 ** x for x in _frange(-6, -2, 10)]}
SVM_RBF_COSTS = [2.0 ** x for x in range(-3, 5)]

#: Labelled rows are few; a fit runs a job per step, so each partition should hold enough to be worth its task.
ROWS_PER_PARTITION = 50_000

TUNING = "model string, place int, params string, auc double, sens double, spec double, best boolean"


def grid_points(grid: dict[str, Sequence]) -> list[dict]:
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def params_text(params: dict) -> str:
    return ";".join(f"{k}={v:g}" if isinstance(v, float) else f"{k}={v}" for k, v in params.items())


@dataclass(frozen=True)
class Family:
    """A kind of classifier.

    ``stages`` gives the Spark ML stages of a grid point for a number of training rows; they lead
    from the vector ``features`` to ``probability``. ``measure`` replaces ``point_metrics`` where one
    fit serves several points. Rows are projected onto the unit sphere first if ``spatial``.
    ``weighs`` says that the stages heed the column ``weight``. ``first`` holds stages that all
    points share; they run once over the rows, not in every pass of every fit.
    """

    name: str
    points: list[dict]
    stages: Callable[[dict, int], list]
    parallelism: int = 8
    spatial: bool = False
    weighs: bool = False
    first: tuple[Transformer, ...] = ()
    measure: Callable[[Family, list[tuple[DataFrame, DataFrame]]], dict] | None = None


@dataclass
class TunedModel:
    """Results of every grid point, the model of the best one, and its predictions of the test rows."""

    tuning: DataFrame
    model: PipelineModel
    predictions: DataFrame


def scaling(train: DataFrame, features: Sequence[str], spatial: bool = False) -> list[Transformer]:
    """Stages from feature columns to a vector centred and scaled by the training rows; nulls and constants are 0."""
    terms = []
    stats = scaling_stats(train, features, "weight" if "weight" in train.columns else None)
    for i, (name, (mean, sd)) in enumerate(stats.items()):
        term = f"coalesce((cast(`{name}` as double) - ({mean!r}D)) / {sd!r}D, 0D)" if sd else "0D"
        terms.append(f"{term} as _scaled{i}")
    names = [f"_scaled{i}" for i in range(len(terms))]
    stages = [
        SQLTransformer(statement=f"select *, {', '.join(terms)} from __THIS__"),
        VectorAssembler(inputCols=names, outputCol="_scaled" if spatial else "features"),
    ]
    return [*stages, Normalizer(inputCol="_scaled", outputCol="features")] if spatial else stages


def labelled(df: DataFrame, stages: Sequence[Transformer]) -> DataFrame:
    """(key, product_id, label, features, weight) of rows with a target; each weighs 1 unless it has a weight. Rows of ``alike`` have no key."""
    rows = PipelineModel(list(stages)).transform(df)
    ids, weight = [c for c in ROW_ID if c in df.columns], F.col("weight") if "weight" in df.columns else F.lit(1.0)
    return rows.select(*ids, F.col("target").cast("double").alias("label"), "features", weight.alias("weight"))


def alike(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """(is_fit, target, features, weight) with one row for rows that are equal in all of these; it weighs as much as they are many."""
    checkpoint_root(train.sparkSession)
    values = F.array(*(F.col(f"`{c}`").cast("double") for c in features))
    rows = train.groupBy("is_fit", "target", values.alias("_x")).agg(F.count("*").cast("double").alias("weight")).checkpoint()
    return rows.select("is_fit", "target", *(F.col("_x")[i].alias(c) for i, c in enumerate(features)), "weight")


def merged(rows: DataFrame, *by: str) -> DataFrame:
    """(``by``, label, features, weight) with one row for equal ones, which weighs as much as they do together."""
    checkpoint_root(rows.sparkSession)
    sums = rows.groupBy(*by, "label", vector_to_array("features").alias("x")).agg(F.sum("weight").alias("weight"))
    return sums.select(*by, "label", array_to_vector("x").alias("features"), "weight").checkpoint()


def prepared(family: Family, rows: DataFrame) -> DataFrame:
    """``rows`` packed and cached as the stages of every point of ``family`` take them.

    They are cut from their lineage, which would be sent to tasks in every step of every fit.
    """
    checkpoint_root(rows.sparkSession)
    return PipelineModel(list(family.first)).transform(packed(rows)).checkpoint().cache()


def packed(df: DataFrame) -> DataFrame:
    """``df`` in as few partitions as its rows need, in an order that is the same in every run."""
    parts = 1 + df.count() // ROWS_PER_PARTITION
    order = ROW_ID if "key" in df.columns else ("label", vector_to_array("features"))
    return df.repartition(parts, *order).sortWithinPartitions(*order)


def total_weight(rows: DataFrame) -> int:
    """The number of rows that ``rows`` stand for."""
    return round(rows.agg(F.sum("weight")).first()[0] or 0)


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def holdout_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """AUC, sensitivity and specificity (predicting 1 at prob >= 0.5) per group of scored rows."""
    weight = F.col("weight") if "weight" in scored.columns else F.lit(1.0)
    obs = scored.select(*group_cols, F.col("label").cast("int").alias("obs"), F.col("prob").alias("score"), weight.alias("weight"))
    area = ev.auc(obs, "obs", "score", group_cols, "weight")

    def rate(of: Column, right: Column) -> Column:
        return F.try_divide(F.sum(F.when(of & right, F.col("weight")).otherwise(0.0)), F.sum(F.when(of, F.col("weight")).otherwise(0.0)))

    rates = obs.groupBy(*group_cols).agg(
        rate(F.col("obs") == 1, F.col("score") >= 0.5).alias("sens"), rate(F.col("obs") == 0, F.col("score") < 0.5).alias("spec")
    )
    return area.join(rates, list(group_cols))


def fitted(family: Family, point: dict, rows: DataFrame, size: int) -> PipelineModel:
    """The stages of ``point`` fitted on ``prepared`` rows, which stand for ``size`` rows."""
    return Pipeline(stages=family.stages(point, size)).fit(rows)


def point_metrics(family: Family, splits: list[tuple[DataFrame, DataFrame]]) -> dict[tuple[int, int], tuple]:
    """(auc, sens, spec) by (split, point): every point fitted on the first rows of every split and measured on the second.

    Fits of all splits run side by side. Their scores form one stored table, which is
    measured in one pass.
    """
    spark = splits[0][0].sparkSession
    folder = f"{stage_folder(spark, 'scores')}-{uuid.uuid4().hex[:12]}"
    sizes = [total_weight(fit_rows) for fit_rows, _ in splits]

    def run(job: tuple[int, int]) -> None:
        split, place = job
        fit_rows, check_rows = splits[split]
        scored = fitted(family, family.points[place], fit_rows, sizes[split]).transform(check_rows)
        scored.select("label", positive_probability().alias("prob"), "weight").write.parquet(f"{folder}/split={split}/point={place}")

    with ThreadPoolExecutor(max_workers=family.parallelism) as pool:
        list(pool.map(run, itertools.product(range(len(splits)), range(len(family.points)))))
    scores = spark.read.schema("label double, prob double, weight double, split int, point int").parquet(folder)
    return {(m["split"], m["point"]): (m["auc"], m["sens"], m["spec"]) for m in holdout_metrics(scores, ["split", "point"]).collect()}


def elastic_net_metrics(family: Family, splits: list[tuple[DataFrame, DataFrame]]) -> dict[tuple[int, int], tuple]:
    """What ``point_metrics`` gives, with all points of a split fitted in the same passes over its rows."""
    alpha, penalty = (np.array([float(p[name]) for p in family.points]) for name in ("alpha", "lambda"))

    def scores(split: int) -> DataFrame:
        fit_rows, check_rows = splits[split]
        return linear.point_scores(split, check_rows, linear.fitted_weights(fit_rows, alpha * penalty, (1.0 - alpha) * penalty))

    return shared_metrics(family, scores, range(len(splits)))


def shared_metrics(family: Family, scores: Callable[..., DataFrame], jobs: Iterable) -> dict[tuple[int, int], tuple]:
    """(auc, sens, spec) by (split, point) of the tables that ``scores`` makes of ``jobs``, several at once."""
    with ThreadPoolExecutor(max_workers=family.parallelism) as pool:
        tables = list(pool.map(scores, jobs))
    scored = written(functools.reduce(DataFrame.unionByName, tables), "scores")
    found = {(m["split"], m["point"]): (m["auc"], m["sens"], m["spec"]) for m in holdout_metrics(scored, ["split", "point"]).collect()}
    discard(scored)
    return found


def tuning_table(family: Family, train: DataFrame, stages: Sequence[Transformer]) -> DataFrame:
    """One row per grid point with its measures on the hold-out rows; ``best`` marks the largest AUC, the first on ties."""
    rows = labelled(train.where("is_fit"), stages), labelled(train.where("not is_fit"), stages)
    split = tuple(prepared(family, r) for r in rows)
    found = (family.measure or point_metrics)(family, [split])
    for r in split:
        r.unpersist()
    measures = [found.get((0, i), (None, None, None)) for i in range(len(family.points))]
    best = max(range(len(measures)), key=lambda i: (-math.inf if measures[i][0] is None else measures[i][0], -i))
    table = [(family.name, i, params_text(p), *m, i == best) for i, (p, m) in enumerate(zip(family.points, measures, strict=True))]
    return train.sparkSession.createDataFrame(table, TUNING)


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(key, product_id, target, prob, pred) of labelled rows of the modelling table."""
    scored = model.transform(rows).withColumn("prob", positive_probability())
    return scored.select(*ROW_ID, F.col("target").cast("int").alias("target"), "prob", (F.col("prob") >= 0.5).cast("int").alias("pred"))


def tuned(run: StoredRun, family: Family, train: DataFrame, test: DataFrame, features: Sequence[str]) -> TunedModel:
    """Tune ``family``, fit the best point on all training rows and predict the test rows.

    The results, the model and the predictions are stages of ``run``: each is built once.
    """

    @functools.cache
    def scaled() -> tuple[DataFrame, list[Transformer]]:
        rows = alike(train, features) if family.weighs else train
        return rows, scaling(rows, features, family.spatial)

    def refit() -> PipelineModel:
        point = family.points[results.where("best").first()["place"]]
        table, stages = scaled()
        rows = prepared(family, labelled(table, stages))
        model = fitted(family, point, rows, total_weight(rows))
        rows.unpersist()
        return PipelineModel([*stages, *family.first, *model.stages])

    results = run.table(f"tuning/{family.name}", lambda: tuning_table(family, *scaled()).coalesce(1))
    model = run.model(f"models/{family.name}", refit)
    return TunedModel(results, model, run.table(f"predictions/{family.name}", lambda: predictions(model, test)))


def with_folds(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """``rows`` with a seeded ``fold`` from 1; the sizes of folds differ by one row at most."""
    order = [order_hash(seed, *ROW_ID), *(F.col(c) for c in ROW_ID)]
    return global_row_number(rows, order, name="fold").withColumn("fold", ((F.col("fold") - 1) % folds + 1).cast("int"))


def cross_validated(family: Family, train: DataFrame, features: Sequence[str], folds: int = 5, seed: int = 568) -> DataFrame:
    """(params, fold, auc): each grid point fitted on all folds but one and measured on that one.

    Fold 0 holds the mean over the folds, null if one of them lacks a class.
    """
    vectors = labelled(train, scaling(train, features, family.spatial))
    rows = with_folds(vectors, folds, seed)
    rows = (merged(rows, "fold") if family.weighs else rows).cache()
    splits = [tuple(prepared(family, rows.where(side)) for side in (F.col("fold") != k, F.col("fold") == k)) for k in range(1, folds + 1)]
    found = (family.measure or point_metrics)(family, splits)
    for r in itertools.chain([rows], *splits):
        r.unpersist()
    table = []
    for i, point in enumerate(family.points):
        areas = [found.get((k, i), (None,))[0] for k in range(folds)]
        mean = None if None in areas else sum(areas) / folds
        table += [(params_text(point), k, area) for k, area in enumerate([mean, *areas])]
    return train.sparkSession.createDataFrame(table, "params string, fold int, auc double")


# ---- linear models and networks ------------------------------------------------------------


def elastic_net(grid: dict = ELASTICNET_GRID) -> Family:
    """Logistic regression over the mix of ridge (alpha 0) and lasso (alpha 1) and the strength of the penalty."""

    def stages(point, _rows):
        alpha, penalty = float(point["alpha"]), float(point["lambda"])
        return [LogisticRegression(elasticNetParam=alpha, regParam=penalty, maxIter=100, tol=TOLERANCE, weightCol="weight")]

    return Family("elasticnet", grid_points(grid), stages, weighs=True, measure=elastic_net_metrics)


def network(n_features: int, spatial: bool = False, grid: dict = MLP_GRID, max_iter: int = MLP_MAX_ITER, seed: int = 568) -> Family:
    """One hidden layer over its size. Spark's perceptron has no weight decay, so decay is 0."""

    def stages(point, _rows):
        return [MultilayerPerceptronClassifier(layers=[n_features, int(point["hidden"]), 2], maxIter=max_iter, seed=seed)]

    return Family("mlp_spatial" if spatial else "mlp_scaled", grid_points(grid), stages, spatial=spatial)


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Coefficient of each scaled feature, and the intercept, of a tuned logistic regression."""
    last = model.stages[-1]
    return [*zip(features, map(float, last.coefficients), strict=True), ("(intercept)", float(last.intercept))]


def feature_importance(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float, int]]:
    """(feature, importance, rank): the share of each scaled feature in the sum of absolute coefficients."""
    size = {f: abs(c) for f, c in coefficients(model, features)[:-1]}
    total = sum(size.values()) or 1.0
    ordered = sorted(size, key=lambda f: (-size[f], f))
    return [(f, size[f] / total, i + 1) for i, f in enumerate(ordered)]


# ---- support vector machines ---------------------------------------------------------------


def calibrated_svm(cost: float, rows: int) -> list:
    """A linear classifier on ``mapped`` vectors, and a logistic regression of the label on its margin.

    The probability increases with the margin. The mapped features are used as they are: scaling
    each of them would undo the weights of the kernel.
    """
    return [
        LinearSVC(
            featuresCol="mapped", rawPredictionCol="margins", predictionCol="side",
            regParam=1.0 / (cost * max(rows, 1)), maxIter=100, tol=TOLERANCE, standardization=False, weightCol="weight",
        ),
        VectorSlicer(inputCol="margins", outputCol="margin", indices=[1]),
        LogisticRegression(featuresCol="margin", regParam=0.0, maxIter=100, weightCol="weight"),
    ]


def polynomial_weights(n_features: int, degree: int, scale: float) -> list[float]:
    """Factors that turn the terms of ``PolynomialExpansion`` into those of the kernel (scale x.y + 1)^degree.

    Spark lists, for each feature j, the feature itself, its products with the features
    before it, and its square. The constant term is left to the intercept.
    """
    if degree == 1:
        return [math.sqrt(scale)] * n_features
    weights = []
    for j in range(n_features):
        weights += [math.sqrt(2.0 * scale), *[scale * math.sqrt(2.0)] * j, scale]
    return weights


def polynomial_map(n_features: int, degree: int, scale: float) -> list[Transformer]:
    """The exact feature map of the polynomial kernel of degree 1 or 2."""
    weights = Vectors.dense(polynomial_weights(n_features, degree, scale))
    return [
        PolynomialExpansion(degree=degree, inputCol="features", outputCol="terms"),
        ElementwiseProduct(scalingVec=weights, inputCol="terms", outputCol="mapped"),
    ]


class PolynomialScores(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Probabilities of both classes from the weights of the polynomial terms of a vector; the last weight is the intercept."""

    weights = Param(Params._dummy(), "weights", "weight of each term, then the intercept", TypeConverters.toListFloat)
    degree = Param(Params._dummy(), "degree", "degree of the terms, 1 or 2", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="probability", weights=None, degree=1):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(inputCol="features", outputCol="probability", degree=1)

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = linear.probabilities(np.array(self.getOrDefault(self.weights))[:, None], self.getOrDefault(self.degree))

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def both(x: pd.Series) -> pd.Series:
            prob = scores(x)
            return pd.Series(list(np.hstack([1.0 - prob, prob])), dtype=object)

        return df.withColumn(self.getOutputCol(), array_to_vector(both(vector_to_array(self.getInputCol()))))


class PolynomialSvm(Estimator):
    """A calibrated support vector machine on polynomial terms, each with a penalty of its own."""

    def __init__(self, penalties: np.ndarray, degree: int):
        super().__init__()
        self.penalties, self.degree = penalties, degree

    def _fit(self, df: DataFrame) -> PolynomialScores:
        weights = linear.margin_weights(df, self.penalties, self.degree)
        return PolynomialScores(weights=weights[:, 0].tolist(), degree=self.degree)


def polynomial_svm(n_features: int, grid: dict = SVM_POLY_GRID) -> Family:
    """Polynomial-kernel classifier.

    Degree 2 has about half the square of the feature count as terms, so all points of a
    degree share the passes over the rows. They differ only in the penalties of the terms.
    """

    def penalties(points, rows):
        factors = [np.square(polynomial_weights(n_features, int(p["degree"]), float(p["scale"]))) for p in points]
        return np.array([1.0 / (float(p["cost"]) * max(rows, 1) * f) for p, f in zip(points, factors, strict=True)]).T

    def stages(point, rows):
        return [PolynomialSvm(penalties([point], rows), int(point["degree"]))]

    def measure(family, splits):
        sizes = [total_weight(fit_rows) for fit_rows, _ in splits]

        def scores(job):
            split, degree = job
            places = [i for i, p in enumerate(family.points) if p["degree"] == degree]
            fit_rows, check_rows = splits[split]
            weights = linear.margin_weights(fit_rows, penalties([family.points[i] for i in places], sizes[split]), degree)
            return linear.point_scores(split, check_rows, weights, places, degree)

        return shared_metrics(family, scores, itertools.product(range(len(splits)), sorted(set(grid["degree"]))))

    return Family("svm_poly", grid_points(grid), stages, parallelism=2, weighs=True, measure=measure)


class FourierFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Random Fourier features z(x) = sqrt(2/D) cos(W x + b), whose products approximate exp(-sigma |x - y|^2).

    W and b follow from the seed, so the saved parameters are the whole map.
    """

    sigma = Param(Params._dummy(), "sigma", "width of the kernel", TypeConverters.toFloat)
    dims = Param(Params._dummy(), "dims", "number of features D", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the random projection", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, sigma=1.0, dims=200, seed=568):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(sigma=1.0, dims=200, seed=568)

    def _transform(self, df: DataFrame) -> DataFrame:
        sigma, dims, seed = (self.getOrDefault(p) for p in (self.sigma, self.dims, self.seed))

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def project(x: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series([], dtype=object)
            m, rng = np.vstack(x.to_numpy()), np.random.default_rng(seed)
            w = rng.normal(0.0, math.sqrt(2.0 * sigma), size=(m.shape[1], dims))
            return pd.Series(list(math.sqrt(2.0 / dims) * np.cos(m @ w + rng.uniform(0.0, 2.0 * math.pi, size=dims))))

        return df.withColumn(self.getOutputCol(), array_to_vector(project(vector_to_array(self.getInputCol()))))


def radial_svm(sigma: float, costs: Sequence[float] = SVM_RBF_COSTS) -> Family:
    """Radial-kernel classifier of a given width over its cost."""

    def stages(point, rows):
        return calibrated_svm(float(point["cost"]), rows)

    kernel = FourierFeatures(inputCol="features", outputCol="mapped", sigma=float(sigma))
    return Family("svm_rbf", [{"sigma": float(sigma), "cost": c} for c in costs], stages, weighs=True, first=(kernel,))


# ---- boosted trees -------------------------------------------------------------------------

TREES_PER_PASS = 25


def truncated_margins(model, df: DataFrame, rounds: Sequence[int], trees_per_pass: int = TREES_PER_PASS) -> DataFrame:
    """Boosting margin of the first k trees for each k in ``rounds``, as columns m_<k>.

    Trees are applied ``trees_per_pass`` at a time onto a running margin; after
    each pass the rows are checkpointed, so the plan never holds hundreds of
    chained tree projections (whose analysis time grows with the square of
    their number).
    """
    checkpoint_root(df.sparkSession)
    wanted = sorted({int(k) for k in rounds})
    trees, weights = model.trees, model.treeWeights
    scored = df.select(*ROW_ID, "label", "features", F.lit(0.0).alias("_m"))
    kept: list[int] = []
    for start in range(0, len(trees), trees_per_pass):
        names = []
        for t in range(start, min(start + trees_per_pass, len(trees))):
            name = f"_t{t}"
            scored = trees[t].copy().setFeaturesCol("features").setPredictionCol(name).transform(scored)
            names.append(name)
        running = F.col("_m")
        marks = []
        for t, name in enumerate(names, start=start + 1):
            running = running + F.col(name) * F.lit(float(weights[t - 1]))
            if t in wanted:
                marks.append(running.alias(f"m_{t}"))
        scored = scored.select(*ROW_ID, "label", "features", *[f"m_{k}" for k in kept], *marks, running.alias("_m"))
        kept += [t for t in range(start + 1, start + len(names) + 1) if t in wanted]
        scored = scored.checkpoint(eager=True)
    return scored.select(*ROW_ID, "label", *[F.col(f"m_{k}") if k in kept else F.col("_m").alias(f"m_{k}") for k in wanted])


def boosted_trees(grid: dict = GBT_GRID, seed: int = 568) -> Family:
    """Boosted trees over rounds, learning rate and depth.

    The boosting sum is additive in its trees, so one fit of the most rounds measures all
    smaller round counts of the same rate and depth.
    """

    def stages(point, _rows):
        return [
            GBTClassifier(
                maxIter=int(point["rounds"]), stepSize=float(point["learning_rate"]), maxDepth=int(point["depth"]),
                subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=seed,
            )
        ]

    def measure(family, splits):
        rounds = sorted(set(grid["rounds"]))
        shapes = list(itertools.product(range(len(splits)), grid["learning_rate"], grid["depth"]))

        def run(job):
            split, rate, depth = job
            fit_rows, check_rows = splits[split]
            model = fitted(family, {"rounds": rounds[-1], "learning_rate": rate, "depth": depth}, fit_rows, 0).stages[0]
            margins = truncated_margins(model, check_rows, rounds)
            each = F.explode(F.array(*(F.struct(F.lit(k).alias("rounds"), F.col(f"m_{k}").alias("m")) for k in rounds)))
            scores = margins.select("label", each.alias("r")).select("label", "r.rounds", (1 / (1 + F.exp(-2 * F.col("r.m")))).alias("prob"))
            for m in holdout_metrics(scores, ["rounds"]).collect():
                place = family.points.index({"rounds": m["rounds"], "learning_rate": rate, "depth": depth})
                yield (split, place), (m["auc"], m["sens"], m["spec"])

        with ThreadPoolExecutor(max_workers=family.parallelism) as pool:
            return dict(itertools.chain.from_iterable(pool.map(lambda job: list(run(job)), shapes)))

    return Family("gbt", grid_points(grid), stages, parallelism=4, measure=measure)


def family(name: str, n_features: int, width: float | None = None, seed: int = 568) -> Family:
    """The family ``name`` with its whole grid; ``width`` is that of the radial kernel."""
    makers = {
        "elasticnet": elastic_net,
        "svm_poly": lambda: polynomial_svm(n_features),
        "svm_rbf": lambda: radial_svm(width),
        "mlp_scaled": lambda: network(n_features, seed=seed),
        "mlp_spatial": lambda: network(n_features, spatial=True, seed=seed),
        "gbt": lambda: boosted_trees(seed=seed),
    }
    return makers[name]()
