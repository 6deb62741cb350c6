"""Modelling-data queries: sampling, labels, affinity features, splits, column
alignment and the feature diagnostics, plus the whole modelling-data job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import modelling as mdl
from basketry.operators import sampling as smp
from basketry.plans.sqltext import KEPT_LINES_CTE
from basketry.plans.workspace import DEFAULT_CUTOFF, DEFAULT_SEED, SampleSizes, workspace
from basketry.session import stage_folder
from basketry.sources.sinks import new_version, write_version


def new_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who bought a newly launched product in the year after the cut-off."""
    return workspace(spark, folder).new_product_buyers()


NEW_PRODUCT_BUYERS_SQL = f"""WITH {KEPT_LINES_CTE},
np AS (SELECT DISTINCT trim(product_id) AS product_id FROM new_products WHERE product_id IS NOT NULL)
SELECT customer_id, min(order_date) AS first_new_date, count(DISTINCT product_id) AS new_products_bought
FROM kept_lines WHERE order_date >= DATE '2015-01-01' AND order_date < DATE '2016-01-01'
  AND product_id IN (SELECT product_id FROM np)
GROUP BY customer_id"""


def sample_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded sample of earlier-year customers topped up with later new-product buyers."""
    return workspace(spark, folder).sample()


def positive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (order, product) of the sampled customers in the two modelling years."""
    return workspace(spark, folder).positives()


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 products in the most positive rows."""
    return workspace(spark, folder).top_products()


def negative_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, a seeded draw of popular and new products not bought in that order."""
    return workspace(spark, folder).negatives()


def target_data(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled modelling rows: positives and sampled negatives."""
    return workspace(spark, folder).target()


def cf_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 affinity scores on every labelled row."""
    return workspace(spark, folder).cf_table()


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier rows fit; a seeded half of the later rows per class is hold-out, the rest test."""
    return workspace(spark, folder).roles().select("key", "product_id", "target", "role")


def customer_split(spark: SparkSession, folder: str) -> DataFrame:
    """Later rows split by customer: a seeded quarter of the customers is tested."""
    ws = workspace(spark, folder)
    return smp.customer_split(ws.target(), 0.25, ws.seed).select("key", "product_id", "customer_id", "role")


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with exactly the training table's varying feature columns, in training order."""
    _, test, _ = workspace(spark, folder).aligned()
    return test


def zero_variance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feature columns of the training rows and whether they are dropped as constant."""
    table = workspace(spark, folder).model_table()
    train = table.where(F.col("role").isin("fit", "holdout"))
    return mdl.zero_variance_report(train, mdl.feature_columns(table))


def near_zero_var(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency ratio, percent unique and near-zero-variance flags per numeric training feature."""
    train, _, features = workspace(spark, folder).aligned()
    return mdl.near_zero_var(train, mdl.numeric_columns(train, features))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric training features."""
    train, _, features = workspace(spark, folder).aligned()
    return mdl.correlation_matrix(train, mdl.numeric_columns(train, features))


def high_corr_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric training features to drop so no remaining pair has |r| above 0.99."""
    return mdl.high_corr_drop(correlation_matrix(spark, folder), 0.99)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows with numeric features centred and scaled by training statistics."""
    train, test, _ = workspace(spark, folder).scaled()
    return _stack(train, test)


def spatial_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled feature rows projected onto the unit sphere."""
    train, test, _ = workspace(spark, folder).spatial()
    return _stack(train, test)


def _stack(train: DataFrame, test: DataFrame) -> DataFrame:
    a = train.drop("is_fit").withColumn("set", F.lit("train"))
    b = test.drop("is_fit").withColumn("set", F.lit("test"))
    return a.unionByName(b, allowMissingColumns=True)


def kernel_width(spark: SparkSession, folder: str) -> DataFrame:
    """Radial-kernel widths from the spread of squared distances between training rows."""
    return workspace(spark, folder).kernel_width()


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows with pack quantity and tenure and their log(1 + x) copies."""
    ws = workspace(spark, folder)
    items = ws.item_features().select("product_id", "pack_qty")
    customers = ws.customer_features().select("customer_id", "tenure")
    table = ws.target().join(items, "product_id", "left").join(customers, "customer_id", "left")
    return mdl.log_features(table, ["pack_qty", "tenure"])


def run_training_tables(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    cutoff: str = DEFAULT_CUTOFF,
    sizes: SampleSizes = SampleSizes(),
) -> DataFrame:
    """Whole modelling-data job: sample, label, score, split and align, then write the
    training table (fit and hold-out rows with ``is_fit``) and the test table as a new
    version below ``output_folder``. Returns row counts per (role, target)."""
    ws = workspace(spark, input_folder, cutoff, seed, sizes)
    train, test, _ = ws.aligned()
    version = new_version()
    out = output_folder.rstrip("/")
    written_train = spark.read.parquet(write_version(train, f"{out}/training", version))
    written_test = spark.read.parquet(write_version(test, f"{out}/test", version))
    rows = written_train.select("role", "target").unionByName(written_test.select("role", "target"))
    return rows.groupBy("role", "target").agg(F.count(F.lit(1)).alias("rows"))


def training_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling-data job over ``folder``, writing below the session's checkpoint folder."""
    return run_training_tables(spark, folder, stage_folder(spark, "training_tables"))
