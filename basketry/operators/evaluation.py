"""Classifier evaluation: AUC, ROC points, DeLong interval, report, confusion
statistics and score histograms.

Rank statistics are computed from per-distinct-score counts. Cumulative counts
over the global score order come from range-partitioned running sums plus
per-partition offsets, so no single task has to see every score.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordering import global_running_sums

Z95 = 1.959964


def score_counts(df: DataFrame, obs: str = "obs", score: str = "score", group_cols=(), weight: str | None = None) -> DataFrame:
    """(score, pos, neg) per distinct score; rows with a null outcome or score are ignored. A row counts ``weight`` times, if given."""
    times = F.col(weight) if weight else F.lit(1)
    rows = df.where(F.col(obs).isNotNull() & F.col(score).isNotNull())
    return rows.groupBy(*group_cols, F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(F.col(obs) == 1, times).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(obs) == 0, times).otherwise(0)).cast("double").alias("neg"),
    )


def ranked_counts(df: DataFrame, obs: str = "obs", score: str = "score") -> DataFrame:
    """score_counts with running totals in ascending score order (current score included)."""
    return global_running_sums(score_counts(df, obs, score), [F.col("score").asc()], ["pos", "neg"])


def auc(df: DataFrame, obs: str = "obs", score: str = "score", group_cols=(), weight: str | None = None) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counted half (per group if given)."""
    counts = score_counts(df, obs, score, group_cols, weight)
    r = global_running_sums(counts, [F.col("score").asc()], ["pos", "neg"], group_cols=list(group_cols))
    below = F.col("cum_neg") - F.col("neg")
    s = r.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("U")
    )
    return s.select(
        *group_cols,
        F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def _totals(counts: DataFrame) -> tuple[float, float]:
    """Total positives and negatives: a one-row aggregate read back as two numbers."""
    row = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return float(row["P"] or 0.0), float(row["N"] or 0.0)


def _ratio(a, b: float):
    return a / F.lit(b) if b else F.lit(None).cast("double")


#: Exact numbers that products of two row counts fit in.
_WHOLE = "decimal(19, 0)"


def roc_curve(df: DataFrame, obs: str = "obs", score: str = "score", whole: bool = False) -> DataFrame:
    """Sensitivity, specificity and error when predicting 1 for score >= cut-off, per cut-off.

    ``whole`` adds sum and gap of sensitivity and specificity as whole numbers, times
    the rows of both classes, so that equal ones compare as equal.
    """
    counts = score_counts(df, obs, score)
    P, N = _totals(counts)
    desc = global_running_sums(counts, [F.col("score").desc()], ["pos", "neg"])
    spark = df.sparkSession
    inf = spark.createDataFrame([(math.inf, 0.0, 0.0)], "score double, cum_pos double, cum_neg double")
    points = desc.select("score", "cum_pos", "cum_neg").unionByName(inf)
    hits, passed = F.col("cum_pos").cast(_WHOLE) * int(N), (F.lit(N) - F.col("cum_neg")).cast(_WHOLE) * int(P)
    return points.select(
        F.col("score").alias("cutoff"),
        *([(hits + passed).alias("whole_sum"), F.abs(hits - passed).alias("whole_gap")] if whole else []),
        _ratio(F.col("cum_pos"), P).alias("sens"),
        _ratio(F.lit(N) - F.col("cum_neg"), N).alias("spec"),
        _ratio((F.lit(P) - F.col("cum_pos")) + F.col("cum_neg"), P + N).alias("error"),
    )


def _round3(c):
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(math.inf)), c).otherwise(F.round(c, 3))


def auc_report(df: DataFrame, obs: str = "obs", score: str = "score") -> DataFrame:
    """AUC, mean sensitivity and specificity, best cut-offs and minimum error, to 3 places."""
    roc = roc_curve(df, obs, score, whole=True)
    area = auc(df, obs, score).first()["auc"]
    s = roc.agg(
        F.avg("sens").alias("mean_sens"),
        F.avg("spec").alias("mean_spec"),
        F.min(F.struct(F.col("whole_gap").alias("g"), (-F.col("cutoff")).alias("nc"))).alias("min_gap"),
        F.max(F.struct(F.col("whole_sum").alias("s"), F.col("cutoff").alias("c"))).alias("max_sum"),
        F.min(F.struct(F.col("error").alias("e"), (-F.col("cutoff")).alias("nc"))).alias("min_err"),
    )
    return s.select(
        _round3(F.lit(area).cast("double")).alias("auc"),
        _round3(F.col("mean_sens")).alias("mean_sens"),
        _round3(F.col("mean_spec")).alias("mean_spec"),
        _round3(-F.col("min_gap.nc")).alias("cut_min_gap"),
        _round3(F.col("max_sum.c")).alias("cut_max_sum"),
        _round3(F.col("min_err.e")).alias("min_error"),
        _round3(-F.col("min_err.nc")).alias("cut_min_error"),
    )


def auc_ci(df: DataFrame, obs: str = "obs", score: str = "score") -> DataFrame:
    """AUC with a 95 % interval from DeLong's variance of the placement values."""
    r = ranked_counts(df, obs, score)
    P, N = _totals(r)
    spark = df.sparkSession
    schema = "auc double, lower double, upper double"
    if P < 2 or N < 2:
        return spark.createDataFrame([(None, None, None)], schema)
    v = ((F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("neg")) / F.lit(N)
    w = ((F.lit(P) - F.col("cum_pos")) + 0.5 * F.col("pos")) / F.lit(P)
    placed = r.select("pos", "neg", v.alias("v"), w.alias("w")).cache()
    area = placed.agg((F.sum(F.col("pos") * F.col("v")) / F.lit(P)).alias("a")).first()["a"]
    ss = placed.agg(
        F.sum(F.col("pos") * F.pow(F.col("v") - F.lit(area), 2)).alias("ssv"),
        F.sum(F.col("neg") * F.pow(F.col("w") - F.lit(area), 2)).alias("ssw"),
    )
    placed.unpersist()
    var = F.col("ssv") / F.lit((P - 1) * P) + F.col("ssw") / F.lit((N - 1) * N)
    half = F.lit(Z95) * F.sqrt(var)
    return ss.select(
        F.lit(area).cast("double").alias("auc"),
        F.greatest(F.lit(0.0), F.lit(area) - half).alias("lower"),
        F.least(F.lit(1.0), F.lit(area) + half).alias("upper"),
    )


def confusion_matrix(df: DataFrame, obs: str = "obs", pred: str = "pred") -> DataFrame:
    """Confusion counts, accuracy, kappa, sensitivity, specificity, predictive values, prevalence."""
    o, p = F.col(obs), F.col(pred)
    c = df.agg(
        F.count_if((o == 1) & (p == 1)).alias("tp"),
        F.count_if((o == 0) & (p == 1)).alias("fp"),
        F.count_if((o == 0) & (p == 0)).alias("tn"),
        F.count_if((o == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn

    def ratio(a, b):
        return F.when(b != 0, a / b)

    acc = ratio(tp + tn, n)
    pe = ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    return c.select(
        "tp", "fp", "tn", "fn",
        acc.alias("accuracy"),
        ratio(acc - pe, F.lit(1.0) - pe).alias("kappa"),
        ratio(tp, tp + fn).alias("sens"),
        ratio(tn, tn + fp).alias("spec"),
        ratio(tp, tp + fp).alias("ppv"),
        ratio(tn, tn + fn).alias("npv"),
        ratio(tp + fn, n).alias("prevalence"),
    )


def outcome_label(obs: str = "obs"):
    return F.when(F.col(obs) == 1, F.lit("Purchase")).otherwise(F.lit("Not purchase"))


def score_histogram(df: DataFrame, obs: str = "obs", prob: str = "prob", bins: int = 20) -> DataFrame:
    """Rows per (outcome label, probability bin) over all bins of both labels, empty bins as 0."""
    rows = df.where(F.col(prob).isNotNull() & F.col(obs).isin(0, 1))
    b = F.least(F.floor(F.col(prob) * bins) + 1, F.lit(bins)).cast("int")
    counts = rows.groupBy(outcome_label(obs).alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(lab, k) for lab in ("Purchase", "Not purchase") for k in range(1, bins + 1)], "label string, bin int"
    )
    return grid.join(counts, ["label", "bin"], "left").select(
        "label", "bin", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
