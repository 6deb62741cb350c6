"""Model tables: affinity-score features, feature joins, column alignment, constant
removal, near-zero-variance metrics, correlations, scaling, spatial sign and the
radial-kernel width estimate."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import order_hash
from basketry.operators.attributes import GROUPINGS
from basketry.operators.features import varying_columns
from basketry.operators.joins import broadcast_if_small
from basketry.operators.ordering import global_row_number

# Row identity, label and role columns: never features.
ID_COLUMNS = ("key", "product_id", "customer_id", "order_no", "target", "is_later", "role", "is_fit", "set")
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def score_column(grouping: str) -> str:
    return f"score_{grouping}"


def cf_features(target: DataFrame, scores: DataFrame, item_long: DataFrame) -> DataFrame:
    """The 18 affinity scores of each target row's customer for the row's product's item values.

    Scores depend on the customer and the product only, so they are looked up once for each such
    pair, however many orders it is in. Only the target customers' scores are needed, so the score
    table is semi-joined to them first.
    """
    rows = target.select("key", "product_id", "customer_id", "target", "is_later")
    pair = ["customer_id", "product_id"]
    relevant = scores.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
    expanded = rows.select(*pair).distinct().join(broadcast_if_small(item_long), "product_id")
    scored = expanded.join(relevant, ["grouping", "customer_id", "item"], "left")
    wide = scored.groupBy(*pair).agg(
        *[F.max(F.when(F.col("grouping") == g, F.col("score"))).alias(score_column(g)) for g in GROUPINGS]
    )
    out = rows.join(wide, pair, "left")
    return out.select(
        "key", "product_id", "customer_id", "target", "is_later",
        *[F.coalesce(F.col(score_column(g)), F.lit(0.0)).alias(score_column(g)) for g in GROUPINGS],
    )


def model_table(cf: DataFrame, roles: DataFrame, item_features: DataFrame, customer_features: DataFrame) -> DataFrame:
    """cf features with the row's role and the product's and customer's feature columns."""
    return with_features(cf.join(roles.select("key", "product_id", "role"), ["key", "product_id"]), item_features, customer_features)


def with_features(cf: DataFrame, item_features: DataFrame, customer_features: DataFrame) -> DataFrame:
    """cf features with the product's and customer's feature columns."""
    customers = customer_features.join(cf.select("customer_id").distinct(), "customer_id", "left_semi")
    return cf.join(broadcast_if_small(item_features), "product_id", "left").join(customers, "customer_id", "left")


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ID_COLUMNS]


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    cols = feature_columns(df) if columns is None else list(columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in cols if isinstance(types[c], NUMERIC_TYPES)]


def align_columns(table: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training rows (fit, holdout) and test rows with the same feature columns in the same order.

    Training keeps only columns with at least two distinct values (null counts
    as a value); a training column the test side lacks is added as 0. Both have
    ``is_fit``, which is false for test rows.
    """
    table = table.withColumn("is_fit", F.col("role") == "fit")
    train = table.where(F.col("role").isin("fit", "holdout"))
    test = table.where(F.col("role") == "test")
    keep = varying_columns(train, feature_columns(table))
    ids = [c for c in ID_COLUMNS if c in train.columns]
    train_out = train.select(*ids, *keep)
    test_ids = [c for c in ids if c in test.columns]
    test_out = test.select(*test_ids, *[F.col(c) if c in test.columns else F.lit(0).alias(c) for c in keep])
    return train_out, test_out, keep


def zero_variance_report(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct values (null counts as one) capped at 2, and whether it is dropped."""
    keep = set(varying_columns(train, columns))
    # A column that does not vary holds exactly one value (possibly null) unless the table is empty.
    constant = 0 if train.isEmpty() else 1
    rows = [(c, 2 if c in keep else constant, c not in keep) for c in columns]
    return train.sparkSession.createDataFrame(rows, "column_name string, distinct_values int, dropped boolean")


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("s")
    )
    return stacked.select("s.column_name", "s.value").where(F.col("value").isNotNull())


def near_zero_var(train: DataFrame, columns: Sequence[str], freq_cut: float = 19.0, unique_cut: float = 10.0) -> DataFrame:
    """Frequency ratio, percent unique and the zero / near-zero variance flags per numeric column.

    Value counts are aggregated map-side; the most frequent value per column
    comes from a max over (count, value) structs and the runner-up from a second
    aggregate that excludes it, so no column's values are gathered in one task.
    """
    counts = _long_values(train, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    first = counts.groupBy("column_name").agg(
        F.max(F.struct("n", "value")).alias("top"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum("n").alias("rows"),
    )
    second = (
        counts.join(F.broadcast(first.select("column_name", F.col("top.value").alias("top_value"))), "column_name")
        .where(F.col("value") != F.col("top_value"))
        .groupBy("column_name")
        .agg(F.max("n").alias("second"))
    )
    spark = train.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    m = names.join(first, "column_name", "left").join(second, "column_name", "left")
    ratio = (F.col("top.n") / F.col("second")).cast("double")
    pct = (F.lit(100.0) * F.col("distinct") / F.col("rows")).cast("double")
    zero = F.coalesce(F.col("distinct"), F.lit(0)) < 2
    return m.select(
        "column_name",
        F.when(~zero, ratio).alias("freq_ratio"),
        F.coalesce(pct, F.lit(0.0)).alias("percent_unique"),
        zero.alias("zero_var"),
        (zero | (F.coalesce(ratio > freq_cut, F.lit(False)) & (F.coalesce(pct, F.lit(0.0)) < unique_cut))).alias("nzv"),
    )


def correlation_matrix(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over rows where both are present.

    Each partition turns its rows into masked moment matrices with numpy
    (counts, sums, cross products: all p x p), emitted as p x p small rows and
    summed by a grouped aggregate. Values are centred on the column means first
    to keep the sums well conditioned.
    """
    columns = list(columns)
    p = len(columns)
    means_row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    means = np.array([means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0 for i in range(p)])
    schema = "i int, j int, n double, sx double, sy double, sxy double, sxx double, syy double"

    def moments(batches):
        acc = None
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan) - means
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype(float)
            part = (mf.T @ mf, xz.T @ mf, xz.T @ xz, (xz * xz).T @ mf)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxy, sxx = acc
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel(), "sx": sx.ravel(), "sy": sx.T.ravel(), "sxy": sxy.ravel(),
            "sxx": sxx.ravel(), "syy": sxx.T.ravel(),
        })

    parts = train.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(moments, schema)
    total = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxy", "sxx", "syy")])
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    tiny = F.lit(1e-12)
    r = F.when((F.col("n") > 1) & (vx > tiny * F.col("sxx")) & (vy > tiny * F.col("syy")),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    spark = train.sparkSession
    names = spark.createDataFrame(list(enumerate(columns)), "i int, column_a string")
    names_b = names.select(F.col("i").alias("j"), F.col("column_a").alias("column_b"))
    return total.join(F.broadcast(names), "i").join(F.broadcast(names_b), "j").select("column_a", "column_b", r.alias("r"))


def high_corr_drop(corr: DataFrame, cutoff: float = 0.99) -> DataFrame:
    """Greedy choice of columns to drop so no remaining pair has |r| above the cut-off.

    Repeatedly take the remaining pair with the largest |r|; of its two columns
    drop the one with the larger mean |r| against the remaining columns. The
    p x p matrix is small (p = feature count), so the greedy pass runs on it
    after collecting.
    """
    rows = corr.collect()
    cols = sorted({r["column_a"] for r in rows})
    idx = {c: i for i, c in enumerate(cols)}
    p = len(cols)
    a = np.zeros((p, p))
    for r in rows:
        if r["r"] is not None and r["column_a"] != r["column_b"]:
            a[idx[r["column_a"]], idx[r["column_b"]]] = abs(r["r"])
    alive = np.ones(p, dtype=bool)
    while True:
        sub = np.where(np.outer(alive, alive), a, 0.0)
        i, j = np.unravel_index(np.argmax(sub), sub.shape)
        if sub[i, j] <= cutoff:
            break
        mean_i = sub[i, alive].sum() / max(alive.sum() - 1, 1)
        mean_j = sub[j, alive].sum() / max(alive.sum() - 1, 1)
        alive[i if mean_i >= mean_j else j] = False
    mean_abs = [(float(a[k, alive].sum() / max(alive.sum() - (1 if alive[k] else 0), 1))) for k in range(p)]
    out = [(c, mean_abs[idx[c]], bool(not alive[idx[c]])) for c in cols]
    return corr.sparkSession.createDataFrame(out, "column_name string, mean_abs_corr double, dropped boolean")


def scaling_stats(train: DataFrame, columns: Sequence[str], weight: str | None = None) -> dict[str, tuple[float, float]]:
    """Training mean and sample standard deviation of each column (nulls ignored). A row counts ``weight`` times, if given."""
    if weight:
        return _weighted_stats(train, columns, F.col(weight))
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def _weighted_stats(train: DataFrame, columns: Sequence[str], weight: Column) -> dict[str, tuple[float, float]]:
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("double").alias("x")) for i, c in enumerate(columns))))
    rows = train.select(weight.alias("w"), values.alias("v")).select("w", "v.*").where("x is not null")
    means = rows.groupBy("i").agg(F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"), (F.min("x") == F.max("x")).alias("same"))
    squares = rows.join(F.broadcast(means), "i").groupBy("i", "n", "mean", "same").agg(F.sum(F.expr("w * (x - mean) * (x - mean)")).alias("ss"))
    found = {r["i"]: (r["mean"], None if r["n"] < 2 else 0.0 if r["same"] else math.sqrt(r["ss"] / (r["n"] - 1))) for r in squares.collect()}
    return {c: found.get(i, (None, None)) for i, c in enumerate(columns)}


def scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / sd per column; a column with sd 0 (or undefined) becomes 0; null stays null."""
    out = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            x = F.col(c).cast("double")
            if mean is None or sd is None or sd == 0:
                expr = F.when(x.isNotNull(), F.lit(0.0))
            else:
                expr = (x - F.lit(mean)) / F.lit(sd)
            out.append(expr.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def spatial_sign(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide every listed column by the row's Euclidean norm over them (nulls as 0)."""
    sq = None
    for c in columns:
        term = F.pow(F.coalesce(F.col(c), F.lit(0.0)), 2)
        sq = term if sq is None else sq + term
    norm = F.sqrt(sq) if sq is not None else F.lit(0.0)
    with_norm = df.withColumn("_norm", norm)
    cols = [
        (F.when(F.col("_norm") > 0, F.col(c) / F.col("_norm")).otherwise(F.col(c))).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ]
    return with_norm.select(*cols)


def kernel_width(train: DataFrame, columns: Sequence[str], rounds: int = 20, seed: int = 568) -> DataFrame:
    """Radial-kernel widths 1/q90, 1/q50, 1/q10 of squared distances between distinct training rows.

    Equal rows count as one that weighs as much as they do together, cut into parts of at most the
    mean weight. Pairs are sampled by an equi-join: parts get positions 1..n in seeded order and, per
    round r, part i meets part (i + offset_r) mod n (offset_r != 0), so every round adds n pairs
    without a cross join. Distances are counted in steps of 0.01 %.
    """
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])
    rows = train.groupBy(vec.alias("x")).agg(F.count("*").alias("w")).checkpoint()
    mean = rows.agg(F.avg("w")).first()[0] or 1.0
    parts = F.ceil(F.col("w") / F.lit(mean)).cast("int")
    cut = rows.select("x", (F.col("w") / parts).alias("w"), F.explode(F.sequence(F.lit(1), parts)).alias("part"))
    numbered = global_row_number(cut, [order_hash(seed, F.hash("x"), "part"), F.col("x"), F.col("part")], name="pos")
    n = numbered.count()
    rng = np.random.default_rng(seed)
    offsets = sorted({int(o) for o in rng.integers(1, n, size=rounds)}) if n > 1 else [0]
    left = numbered.select(F.col("pos").alias("i"), F.col("x").alias("xa"), F.col("w").alias("wa"))
    partners = left.select("i", "xa", "wa", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset")).select(
        "xa", "wa", (((F.col("i") - 1 + F.col("offset")) % n) + 1).alias("j")
    )
    right = numbered.select(F.col("pos").alias("j"), F.col("x").alias("xb"), F.col("w").alias("wb"))
    d = partners.join(right, "j").select(
        F.aggregate(F.zip_with("xa", "xb", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v).alias("d"),
        (F.col("wa") * F.col("wb")).alias("w"),
    ).where(F.col("d") > 0)
    steps = d.groupBy(F.round(F.log("d"), 4).alias("log_d")).agg(F.ceil(1000 * F.sum("w")).alias("n"))
    q = steps.agg(F.expr("percentile(log_d, array(0.9D, 0.5D, 0.1D), n)").alias("q"))
    return q.select(*(F.exp(-F.col("q")[i]).alias(f"sigma_{name}") for i, name in enumerate(("low", "mid", "high"))))


def log_features(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add log_<c> = ln(1 + c) for each column; null when c is null or at most -1."""
    extra = [F.when(F.col(c) > -1, F.log1p(F.col(c).cast("double"))).alias(f"log_{c}") for c in columns]
    return table.select("*", *extra)


def vector_features(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])
