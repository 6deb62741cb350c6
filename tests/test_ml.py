"""Models, their tuning and what is stored of them, on small rows made up for these tests."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from basketry.operators import evaluation as ev
from basketry.operators import linear, ml
from basketry.session import stage_folder
from basketry.sources.runs import StoredRun


def _rows(spark):
    data = []
    for i in range(60):
        x1, x2, x3 = (i % 7) / 7.0, ((i * 5) % 11) / 11.0, float(i % 2)
        target = 1 if x1 + 0.5 * x2 + 0.3 * x3 > 0.8 else 0
        data.append((f"k{i}", f"p{i % 4}", target, x1, x2, x3))
    # Two repeated rows with opposite labels, so no tree fits the data exactly.
    data += [("k60", "p0", 1, 0.0, 0.0, 0.0), ("k61", "p0", 0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(data, "key string, product_id string, target int, x1 double, x2 double, x3 double")
    return ml.labelled(df, [VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features")])


def test_truncated_margins_match_tree_sums(spark):
    rows = _rows(spark)
    model = GBTClassifier(maxIter=7, maxDepth=2, stepSize=0.3, seed=1).fit(rows)
    rounds = [1, 3, 4, 7, 9]
    got = {
        (r["key"]): r for r in ml.truncated_margins(model, rows, rounds, trees_per_pass=3).collect()
    }
    # Brute force: every tree's prediction per row, summed with its weight.
    scored = rows
    for t, tree in enumerate(model.trees):
        scored = tree.copy().setFeaturesCol("features").setPredictionCol(f"t{t}").transform(scored)
    raw = model.transform(rows).select("key", vector_to_array(F.col("rawPrediction"))[1].alias("raw"))
    raw = {r["key"]: r["raw"] for r in raw.collect()}
    weights = model.treeWeights
    assert len(got) == rows.count()
    for r in scored.collect():
        for k in rounds:
            want = sum(r[f"t{t}"] * weights[t] for t in range(min(k, len(weights))))
            assert math.isclose(got[r["key"]][f"m_{k}"], want, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[r["key"]]["m_7"], raw[r["key"]], rel_tol=1e-9, abs_tol=1e-12)


def test_equal_cut_offs_are_told_apart_by_whole_numbers(spark):
    rng = random.Random(5)
    for _ in range(3):
        rows = [(rng.randrange(2), k / 20) for k in range(20)] + [(0, 0.5), (1, 0.5)]
        P, N = sum(o for o, _ in rows), sum(1 - o for o, _ in rows)
        points = [
            (Fraction(sum(o for o, s in rows if s >= c), P), Fraction(sum(1 - o for o, s in rows if s < c), N), c)
            for c in {s for _, s in rows} | {float("inf")}
        ]
        got = ev.auc_report(spark.createDataFrame(rows, "obs int, score double")).first()
        assert got.cut_max_sum == max((a + b, c) for a, b, c in points)[1]
        assert got.cut_min_gap == min((abs(a - b), -c) for a, b, c in points)[1] * -1


def test_polynomial_terms_multiply_to_the_kernel(spark):
    x, y, scale = [0.5, -1.0, 2.0], [1.5, 0.25, -0.5], 0.3
    rows = spark.createDataFrame([(0, Vectors.dense(x)), (1, Vectors.dense(y))], ["i", "features"])
    dot = sum(a * b for a, b in zip(x, y))
    for degree in (1, 2):
        mapped = PipelineModel(ml.polynomial_map(3, degree, scale)).transform(rows).orderBy("i").collect()
        assert math.isclose(mapped[0].mapped.dot(mapped[1].mapped) + 1, (scale * dot + 1) ** degree)


FAMILIES = {
    "elasticnet": lambda: ml.elastic_net({"alpha": [0.0, 1.0], "lambda": [0.01, 0.1]}),
    "svm_poly": lambda: ml.polynomial_svm(3, {"degree": [1, 2], "scale": [0.1], "cost": [0.25]}),
    "svm_rbf": lambda: ml.radial_svm(0.2, [0.5, 2.0]),
    "mlp_spatial": lambda: ml.network(3, True, {"hidden": [2, 3], "decay": [0.0]}, max_iter=50),
    "gbt": lambda: ml.boosted_trees({"rounds": [2, 4], "learning_rate": [0.4], "depth": [2]}),
}


def _table(spark, n=120):
    """Two telling columns, one of them with nulls, and a constant one; scales differ."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        a, b = rng.gauss(5, 20), rng.gauss(0, 0.1)
        rows.append((f"k{i}", "p", int(a / 20 + b * 10 + rng.gauss(0, 0.4) > 0.3), i % 3 != 0, a, None if i % 17 == 0 else b, 7))
    return spark.createDataFrame(rows, "key string, product_id string, target int, is_fit boolean, a double, b double, c int")


@pytest.mark.parametrize("name", FAMILIES)
def test_a_stored_model_scores_rows_as_the_tuned_one(spark, name):
    table, family = _table(spark), FAMILIES[name]()
    run = StoredRun(spark, stage_folder(spark, f"test-{name}"))
    tuned = ml.tuned(run, family, table, table, ["a", "b", "c"])
    points = tuned.tuning.orderBy("place").collect()
    assert [p.params for p in points] == [ml.params_text(p) for p in family.points]
    best = max(points, key=lambda p: (p.auc, -p.place))
    assert [p.place for p in points if p.best] == [best.place] and best.auc > 0.8
    saved = {r.key: r.prob for r in tuned.predictions.collect()}
    model = PipelineModel.read().session(spark.newSession()).load(run.path(f"models/{name}"))
    again = {r.key: r.prob for r in ml.predictions(model, table).collect()}
    assert len(saved) == 120 and saved.keys() == again.keys()
    assert all(abs(saved[k] - again[k]) <= 1e-12 and 0 <= saved[k] <= 1 for k in saved)


def test_one_fold_of_a_cross_validation_by_hand(spark):
    table, features = _table(spark), ["a", "b", "c"]
    family = FAMILIES["elasticnet"]()
    got = {(r.params, r.fold): r.auc for r in ml.cross_validated(family, table, features, folds=5, seed=3).collect()}
    texts = [ml.params_text(p) for p in family.points]
    assert got.keys() == {(p, k) for p in texts for k in range(6)}
    assert all(math.isclose(got[p, 0], sum(got[p, k] for k in range(1, 6)) / 5) for p in texts)

    rows = ml.with_folds(ml.labelled(table, ml.scaling(table, features)), 5, 3)
    assert sorted(r["count"] for r in rows.groupBy("fold").count().collect()) == [24] * 5
    model = ml.LogisticRegression(elasticNetParam=1.0, regParam=0.1).fit(rows.where("fold != 2"))
    scored = model.transform(rows.where("fold = 2")).select("label", ml.positive_probability().alias("p")).collect()
    pairs = [(a.p > b.p) + (a.p == b.p) / 2 for a in scored for b in scored if a.label > b.label]
    assert math.isclose(got["alpha=1;lambda=0.1", 2], sum(pairs) / len(pairs), abs_tol=0.02)


def test_a_stopped_run_goes_on_with_the_stage_it_was_at(spark):
    folder, built = stage_folder(spark, "test-stopped"), []

    def job(run, stop=False):
        def build(name, rows):
            built.append(name)
            return spark.range(rows)

        first = run.table("first", lambda: build("first", 3))
        second = run.table("deep/second", lambda: build("second", 5 // (not stop)))
        return first.count(), second.count()

    with pytest.raises(ZeroDivisionError):
        job(StoredRun(spark, folder), stop=True)
    # What a stage had written when it was stopped has no mark and is left alone.
    spark.range(9).write.parquet(f"{folder}/deep/second/version=0")
    assert StoredRun(spark, folder).finished("deep/second") is None
    assert job(StoredRun(spark, folder)) == (3, 5)
    assert job(StoredRun(spark.newSession(), folder)) == (3, 5)
    assert built == ["first", "second"]


def test_hold_out_of_one_class_has_no_sensitivity(spark):
    scored = spark.createDataFrame([(0.0, 0.2), (0.0, 0.7)], "label double, prob double")
    rates = ml.holdout_metrics(scored.withColumn("point", F.lit(1)), ["point"]).first()
    assert (rates.sens, rates.spec) == (None, 0.5)


def test_points_fitted_together_measure_as_those_fitted_alone(spark):
    family = FAMILIES["elasticnet"]()
    rows = ml.labelled(_table(spark, 300), ml.scaling(_table(spark, 300), ["a", "b", "c"])).cache()
    splits = [(rows.where("hash(key) % 3 != 0"), rows.where("hash(key) % 3 = 0"))]
    together, alone = family.measure(family, splits), ml.point_metrics(family, splits)
    assert together.keys() == alone.keys() and len(alone) == len(family.points)
    for place, measures in alone.items():
        assert all(abs(a - b) <= 0.03 for a, b in zip(together[place], measures, strict=True))


def test_all_points_of_a_grid_share_the_passes_over_the_rows(spark, monkeypatch):
    family, passes, sums = ml.elastic_net(), [], linear._sums
    rows = ml.labelled(_table(spark), ml.scaling(_table(spark), ["a", "b", "c"])).cache()
    monkeypatch.setattr(linear, "_sums", lambda *args: passes.append(1) or sums(*args))
    found = family.measure(family, [(rows, rows)])
    assert len(found) == 350 and len(passes) < 350


def test_rows_that_repeat_are_fitted_once_with_their_weight(spark, monkeypatch):
    family, features, sizes = FAMILIES["elasticnet"](), ["a", "b", "c"], []
    copies = _table(spark).withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("a") > 0, 5).otherwise(2))))
    copies = copies.withColumn("key", F.concat("key", F.lit("|"), "copy"))
    packed = ml.packed
    monkeypatch.setattr(ml, "packed", lambda rows: sizes.append(rows.count()) or packed(rows))
    tuned = ml.tuned(StoredRun(spark, stage_folder(spark, "test-weights")), family, copies, copies, features)
    assert sizes == [80, 40, 120] and tuned.predictions.count() == copies.count()
    stages = ml.scaling(copies, features)
    each = [ml.labelled(copies.where(side), stages).cache() for side in ("is_fit", "not is_fit")]
    alone = ml.point_metrics(family, [tuple(each)])
    for p in tuned.tuning.collect():
        assert all(abs(a - b) <= 0.03 for a, b in zip((p.auc, p.sens, p.spec), alone[0, p.place], strict=True))


def test_the_radial_kernel_maps_rows_once_for_all_costs(spark, monkeypatch):
    family, maps, transform = FAMILIES["svm_rbf"](), [], ml.FourierFeatures._transform
    monkeypatch.setattr(ml.FourierFeatures, "_transform", lambda self, df: maps.append(1) or transform(self, df))
    table = _table(spark)
    assert ml.tuning_table(family, table, ml.scaling(table, ["a", "b", "c"])).count() == len(family.points) == 2
    # Once for the rows that are fitted and once for those that are measured.
    assert len(maps) == 2


def test_polynomial_machines_fitted_together_measure_as_those_of_spark(spark):
    family = ml.polynomial_svm(3, {"degree": [2], "scale": [0.1], "cost": [0.05, 0.25]})
    rows = ml.labelled(_table(spark, 300), ml.scaling(_table(spark, 300), ["a", "b", "c"])).cache()
    splits = [(rows.where("hash(key) % 3 != 0").cache(), rows.where("hash(key) % 3 = 0").cache())]
    together = family.measure(family, splits)

    def stages(point, size):
        return [*ml.polynomial_map(3, point["degree"], point["scale"]), *ml.calibrated_svm(point["cost"], size)]

    alone = ml.point_metrics(ml.Family("alone", family.points, stages), splits)
    assert together.keys() == alone.keys() == {(0, 0), (0, 1)}
    for place, measures in alone.items():
        assert all(abs(a - b) <= 0.03 for a, b in zip(together[place], measures, strict=True))
