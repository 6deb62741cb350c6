"""Model, evaluation and baseline queries, the validation table and the end-to-end job."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import baselines as bl
from basketry.operators import evaluation as ev
from basketry.operators import ml
from basketry.operators import modelling as mdl
from basketry.operators import sampling as smp
from basketry.plans.workspace import DEFAULT_CUTOFF, DEFAULT_SEED, Workspace, workspace
from basketry.session import written
from basketry.sources.runs import StoredRun
from basketry.sources.sinks import write_csv

#: The model whose predictions are evaluated and which ranks offers: its whole grid is tuned within minutes.
CHOSEN = "svm_rbf"
#: Models of the tables over several models unless others are named; ``ml.family`` knows them all.
MODELS = (CHOSEN,)
BASELINES = ("popular", "random", "ubcf")


def model_elasticnet(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised logistic regression tuned over mixing and penalty; its coefficients are stored beside the model."""
    ws = workspace(spark, folder)
    tuned = ws.tuned("elasticnet")
    rows = ml.coefficients(tuned.model, _features(ws))
    ws.run().table("coefficients/elasticnet", lambda: spark.createDataFrame(rows, "feature string, coefficient double").coalesce(1))
    return tuned.predictions


def model_svm_poly(spark: SparkSession, folder: str) -> DataFrame:
    """Polynomial-feature support vector classifier with calibrated probabilities."""
    return workspace(spark, folder).tuned("svm_poly").predictions


def model_svm_rbf(spark: SparkSession, folder: str) -> DataFrame:
    """Radial-kernel support vector classifier (random Fourier features), calibrated."""
    return workspace(spark, folder).tuned("svm_rbf").predictions


def _features(ws: Workspace) -> list[str]:
    train, _, features = ws.aligned()
    return mdl.numeric_columns(train, features)


def tuning_results(spark: SparkSession, folder: str, models=MODELS) -> DataFrame:
    """Every grid point of every model with hold-out AUC, sensitivity and specificity; the chosen ones are marked."""
    tables = [workspace(spark, folder).tuned(name).tuning.drop("place") for name in models]
    return reduce(DataFrame.unionByName, tables)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each feature in the elastic net: absolute coefficients of the scaled features."""
    ws = workspace(spark, folder)
    rows = ml.feature_importance(ws.tuned("elasticnet").model, _features(ws))
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def cv_results(spark: SparkSession, folder: str, name: str = CHOSEN, folds: int = 5) -> DataFrame:
    """Cross-validated AUC of every grid point of one model on the training rows."""
    ws = workspace(spark, folder)
    return ml.cross_validated(ws.family(name), ws.aligned()[0], _features(ws), folds, ws.seed)


def _loaded(spark: SparkSession, ws: Workspace, name: str) -> PipelineModel:
    """The stored model ``name``, read by a new session."""
    return PipelineModel.read().session(spark.newSession()).load(ws.run().path(f"models/{name}"))


def model_roundtrip(spark: SparkSession, folder: str, name: str = CHOSEN) -> DataFrame:
    """Load a stored model in a new session and score the test rows again."""
    ws = workspace(spark, folder)
    tuned = ws.tuned(name)
    model = _loaded(spark, ws, name)
    loaded = ml.predictions(model, ws.aligned()[1]).select("key", "product_id", F.col("prob").alias("prob_loaded"))
    both = tuned.predictions.withColumnRenamed("prob", "prob_saved").join(loaded, ["key", "product_id"])
    return both.select("key", "product_id", "prob_saved", "prob_loaded", F.abs(F.col("prob_saved") - F.col("prob_loaded")).alias("diff"))


def score_customers(spark: SparkSession, folder: str, scoring_date: str | None = None) -> DataFrame:
    """Rank products that each active customer may buy next, with the stored model; the offers are stored as a table.

    Customers bought in the year before the scoring date (by default the cut-off). Offered
    are popular and new products that they did not buy in that year.
    """
    ws = workspace(spark, folder)
    model = ws.tuned(CHOSEN).model
    start, cut, _ = smp.periods(scoring_date or ws.cutoff)
    recent = ws.kept_lines().where((F.col("order_date") >= F.lit(start).cast("date")) & (F.col("order_date") < F.lit(cut).cast("date")))
    bought = recent.select("customer_id", "product_id").distinct()
    new = smp.new_product_ids(ws.raw.new_products).join(ws.raw.products.select("product_id"), "product_id", "left_semi")
    candidates = ws.top_products().select("product_id").union(new.select("product_id")).distinct()
    offered = F.array(*(F.lit(r["product_id"]) for r in candidates.orderBy("product_id").collect()))
    rows = bought.select("customer_id").distinct().select("customer_id", F.explode(offered).alias("product_id"))
    target = rows.join(bought, ["customer_id", "product_id"], "left_anti").select(
        F.concat("customer_id", F.lit("|")).alias("key"), "customer_id", "product_id", F.lit(False).alias("is_later"), F.lit(0).alias("target")
    )
    cf = mdl.cf_features(written(target, "offered"), ws.scores(), ws.item_long())
    table = mdl.with_features(cf, ws.item_features(), ws.customer_features())
    missing = {c: F.lit(0) for c in _features(ws) if c not in table.columns}
    scored = model.transform(table.withColumns(missing) if missing else table)
    best = Window.partitionBy("customer_id").orderBy(F.desc("prob"), "product_id")
    offers = scored.select("customer_id", "product_id", ml.positive_probability().alias("prob")).withColumn("rank", F.row_number().over(best))
    return ws.run().table(f"offers/{cut}", lambda: offers)


# ---- evaluation on the test predictions of the chosen model ----------------------------------


def _scored(spark, folder) -> DataFrame:
    p = workspace(spark, folder).tuned(CHOSEN).predictions
    return p.select(F.col("target").alias("obs"), F.col("prob").alias("score"), "prob", "pred")


def auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the test probabilities."""
    return ev.auc(_scored(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of the test probabilities."""
    return ev.roc_curve(_scored(spark, folder))


def auc_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-line report of the test probabilities."""
    return ev.auc_report(_scored(spark, folder))


def auc_ci(spark: SparkSession, folder: str) -> DataFrame:
    """AUC with DeLong 95 % interval of the test probabilities."""
    return ev.auc_ci(_scored(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion statistics of the test classes."""
    return ev.confusion_matrix(_scored(spark, folder), "obs", "pred")


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Test probabilities in 20 bins per outcome."""
    return ev.score_histogram(_scored(spark, folder), "obs", "prob")


# ---- baselines -------------------------------------------------------------------------------


def _history_and_test(spark, folder):
    train, test, _ = workspace(spark, folder).aligned()
    return bl.training_history(train), test


def baseline_popular(spark: SparkSession, folder: str) -> DataFrame:
    """Each test customer's ten most popular products not already bought."""
    history, test = _history_and_test(spark, folder)
    return bl.baseline_popular(history, test)


def baseline_random(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random rating per test (customer, product)."""
    _, test = _history_and_test(spark, folder)
    return bl.baseline_random(test, workspace(spark, folder).seed)


def baseline_ubcf(spark: SparkSession, folder: str) -> DataFrame:
    """User-based collaborative-filtering ratings from the 25 most similar training customers."""
    history, test = _history_and_test(spark, folder)
    return bl.baseline_ubcf(history, test)


def baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three baseline ratings on every test row, missing ones as 0."""
    ws = workspace(spark, folder)
    train, test, _ = ws.aligned()
    return _ratings(train, test, ws.seed)


def _ratings(train: DataFrame, test: DataFrame, seed: int) -> DataFrame:
    history = bl.training_history(train)
    return bl.baseline_scores(
        test, bl.baseline_popular(history, test), bl.baseline_random(test, seed), bl.baseline_ubcf(history, test)
    )


def joined_predictions(test: DataFrame, orders: DataFrame, predicted: dict[str, DataFrame], ratings: DataFrame) -> DataFrame:
    """Every test row with its order, outcome, and the probability and class of each model, then the baseline ratings."""
    row = ["key", "product_id"]
    out = test.select("key", "customer_id", "product_id", F.col("target").alias("obs")).withColumn("label", ev.outcome_label("obs"))
    out = out.join(orders.select(*row, "order_no"), row, "left")
    for name, table in predicted.items():
        out = out.join(table.select(*row, F.col("prob").alias(f"prob_{name}"), F.col("pred").alias(f"pred_{name}")), row, "left")
    out = out.join(ratings.drop("customer_id"), row, "left")
    first = ["key", "customer_id", "order_no", "product_id", "obs", "label"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def validation_table(spark: SparkSession, folder: str, models=MODELS) -> DataFrame:
    """Every test row with its outcome and each model's and baseline's probability and class, as a stored table."""
    ws = workspace(spark, folder)

    def build() -> DataFrame:
        predicted = {name: ws.tuned(name).predictions for name in models}
        return joined_predictions(ws.aligned()[1], ws.target(), predicted, baseline_scores(spark, folder))

    return ws.run().table(f"validation/{'-'.join(models)}", build)


def release_models(spark: SparkSession, folder: str, models=MODELS) -> DataFrame:
    """Load every stored model, compare it with the one that was tuned, and write the validation table as CSV from the loaded ones."""
    ws = workspace(spark, folder)
    _, test, _ = ws.aligned()
    rows, loaded = [], {}
    for name in models:
        tuned = ws.tuned(name)
        again = ml.predictions(_loaded(spark, ws, name), test)
        loaded[name] = ws.run().table(f"released/{name}", lambda again=again: again)
        both = tuned.predictions.join(loaded[name].select("key", "product_id", F.col("prob").alias("again")), ["key", "product_id"])
        n, diff = both.agg(F.count("*"), F.max(F.abs(F.col("prob") - F.col("again")))).first()
        area = ev.auc(loaded[name].select(F.col("target").alias("obs"), F.col("prob").alias("score"))).first()["auc"]
        rows.append((name, tuned.tuning.where("best").first()["params"], n, area, diff))
    table = joined_predictions(test, ws.target(), loaded, baseline_scores(spark, folder))
    ws.run().stage("validation_csv", lambda version: write_csv(table, f"{ws.run().folder}/validation_csv", version))
    return spark.createDataFrame(rows, "model string, params string, test_rows bigint, auc double, max_diff double")


def run_propensity_end_to_end(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    cutoff: str = DEFAULT_CUTOFF,
    models=MODELS,
) -> DataFrame:
    """Whole project run: cleaning, features, similarity, modelling data, models, baselines
    and the validation table, each stage stored below ``output_folder``.

    A finished stage is read and not built again, so a job that was stopped goes on with the
    stage that it was at, in a new session too. Returns one row per model and baseline with
    the number of test rows and the AUC of its score.
    """
    from basketry.plans import clean, similarity

    run, ws = StoredRun(spark, output_folder), workspace(spark, input_folder, cutoff, seed)
    run.stage("base", lambda version: clean.run_prepare_base_tables(spark, input_folder, f"{run.folder}/base/version={version}"))
    run.table("item_features", ws.item_features)
    run.table("customer_features", ws.customer_features)
    run.stage("similarity", lambda v: similarity.run_similarity_build(spark, input_folder, f"{run.folder}/similarity/version={v}", cutoff))
    target = run.table("target", ws.target)
    train, test = run.table("training", lambda: ws.aligned()[0]), run.table("test", lambda: ws.aligned()[1])
    features = mdl.numeric_columns(train)
    width = run.table("kernel_width", ws.kernel_width).first()["sigma_low"]
    families = {name: ml.family(name, len(features), width, seed) for name in models}
    predicted = {name: ml.tuned(run, family, train, test, features).predictions for name, family in families.items()}
    validation = run.table("validation", lambda: joined_predictions(test, target, predicted, _ratings(train, test, seed)))
    rows = []
    for name in (*models, *BASELINES):
        score = F.col(f"prob_{name}" if name in models else f"pred_{name}")
        area = ev.auc(validation.select("obs", score.alias("score"))).first()["auc"]
        rows.append((name, validation.count(), area))
    return spark.createDataFrame(rows, "model string, test_rows bigint, auc double")


def propensity_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole project over ``folder``, stored where this session stores its models, so that finished ones are not fitted again."""
    return run_propensity_end_to_end(spark, folder, workspace(spark, folder).run().folder)
