"""Modelling data and baselines, recomputed with pandas from the tables that go into them."""

import itertools

import numpy as np
import pandas as pd
import pytest
from oracle import run_sql
from pyspark.sql import functions as F

from basketry.operators import modelling as mdl
from basketry.operators import sampling
from basketry.plans import features, modelling, models, products
from basketry.plans.sqltext import KEPT_LINES_CTE
from basketry.plans.workspace import SampleSizes, workspace

PAIR = ["key", "product_id"]


@pytest.fixture(scope="module")
def table(spark, small):
    """Results of the named queries as pandas tables, each computed once."""
    found = {}

    def of(query):
        if query not in found:
            found[query] = query(spark, small).toPandas()
        return found[query]

    return of


@pytest.fixture(scope="module")
def kept(small):
    """Kept lines of the two modelling years, from the reference SQL."""
    lines = run_sql(small, f"WITH {KEPT_LINES_CTE} SELECT * FROM kept_lines")
    lines["order_date"] = pd.to_datetime(lines["order_date"])
    return lines[(lines.order_date >= "2014-01-01") & (lines.order_date < "2016-01-01")]


@pytest.fixture(scope="module")
def aligned(spark, small):
    train, test, names = workspace(spark, small).aligned()
    return train.toPandas(), test.toPandas(), mdl.numeric_columns(train, names)


def rows(frame, columns):
    return sorted(map(tuple, frame[list(columns)].astype(str).to_numpy()))


def test_sample_is_drawn_from_customers_of_the_earlier_year(spark, small, table, kept):
    pool = set(kept[kept.order_date < "2015-01-01"].customer_id)
    again = pool & set(table(modelling.new_product_buyers).customer_id)
    sample = table(modelling.sample_customers).customer_id
    assert sample.is_unique and set(sample) <= pool
    assert max(min(1000, len(pool)), min(500, len(again))) <= len(sample) <= min(1000, len(pool)) + min(500, len(again))
    ws = workspace(spark, small)
    draw = lambda lines, seed: {
        r.customer_id for r in sampling.sample_customers(lines, ws.new_product_buyers(), "2015-01-01", 20, 3, seed).collect()
    }
    assert draw(ws.kept_lines(), 1) == draw(ws.kept_lines().repartition(5), 1) != draw(ws.kept_lines(), 2)
    assert 20 <= len(draw(ws.kept_lines(), 1)) <= 23


def test_positive_rows_are_the_products_of_each_order(table, kept):
    own = kept[kept.customer_id.isin(table(modelling.sample_customers).customer_id)]
    want = own.assign(key=own.customer_id + "|" + own.order_no, is_later=own.order_date >= "2015-01-01").drop_duplicates(PAIR)
    got = table(modelling.positive_rows)
    columns = ["key", "customer_id", "order_no", "product_id", "is_later"]
    assert rows(got, columns) == rows(want, columns) and set(got.target) == {1}
    counts = got.product_id.value_counts().rename_axis("product_id").reset_index(name="orders")
    top = counts.sort_values(["orders", "product_id"], ascending=[False, True]).head(25)
    shown = table(modelling.top_products).sort_values("rank")
    assert shown[["product_id", "orders"]].to_numpy().tolist() == top[["product_id", "orders"]].to_numpy().tolist()
    assert shown["rank"].tolist() == list(range(1, len(top) + 1))


def test_negative_rows_are_candidates_that_the_order_lacks(spark, small, table):
    positive, negative = table(modelling.positive_rows), table(modelling.negative_samples)
    new = {x.strip() for x in run_sql(small, "SELECT product_id FROM new_products WHERE product_id IS NOT NULL").product_id}
    assert set(negative.product_id) - set(table(modelling.top_products).product_id) <= new
    assert not negative.duplicated(PAIR).any() and negative.groupby("key").size().max() <= 5
    assert negative.merge(positive, on=PAIR).empty and set(negative.key) <= set(positive.key)
    target = table(modelling.target_data)
    assert len(target) == len(positive) + len(negative) and not target.duplicated(PAIR).any()
    of_key = ["key", "customer_id", "order_no", "is_later"]
    assert len(target[of_key].drop_duplicates()) == positive.key.nunique() == len(positive[of_key].drop_duplicates())
    assert rows(target[target.target == 1], PAIR) == rows(positive, PAIR)


def test_splits_cover_every_row_and_keep_customers_apart(table):
    target = table(modelling.target_data)
    for query in (modelling.stratified_split, modelling.customer_split):
        split = table(query).merge(target[[*PAIR, "is_later", "customer_id"]], on=PAIR, suffixes=("", "_of"))
        assert len(split) == len(target) == len(table(query)) and ((split.role == "fit") == ~split.is_later).all()
    halves = table(modelling.stratified_split).groupby(["target", "role"]).size()
    assert all(abs(halves[c, "holdout"] - halves[c, "test"]) <= 1 for c in (0, 1))
    later = table(modelling.customer_split).query("role != 'fit'").groupby("customer_id").role.agg(set)
    assert later.map(len).max() == 1 and abs(sum("test" in x for x in later) - 0.25 * len(later)) <= 1


def test_test_rows_have_the_training_columns(spark, small, table, aligned):
    train, test, _ = aligned
    assert list(train.columns) == list(test.columns) == list(table(modelling.align_columns).columns)
    assert not test.is_fit.any() and train.is_fit.any() and all(c.replace("_", "a").isalnum() for c in test.columns)
    roles = table(modelling.stratified_split)
    assert rows(test, PAIR) == rows(roles[roles.role == "test"], PAIR)
    whole = workspace(spark, small).model_table().where("role != 'test'").toPandas()
    report = table(modelling.zero_variance_report).set_index("column_name")
    want = {c: min(2, whole[c].nunique(dropna=False)) for c in report.index}
    assert report.distinct_values.to_dict() == want and (report.dropped == (report.distinct_values < 2)).all()
    assert {c for c in report.index if not report.dropped[c]} == set(train.columns) - set(mdl.ID_COLUMNS)


def test_feature_diagnostics(table, aligned):
    train, _, numeric = aligned
    x = train[numeric].astype(float)
    report = table(modelling.near_zero_var).set_index("column_name")
    assert set(report.index) == set(numeric)
    for c in numeric:
        counts = x[c].value_counts()
        ratio = counts.iloc[0] / counts.iloc[1] if len(counts) > 1 else np.nan
        unique = 100 * len(counts) / x[c].count()
        assert np.allclose([report.freq_ratio[c], report.percent_unique[c]], [ratio, unique], equal_nan=True)
        assert report.zero_var[c] == (len(counts) < 2) and report.nzv[c] == (len(counts) < 2 or (ratio > 19 and unique < 10))
    r = table(modelling.correlation_matrix).pivot(index="column_a", columns="column_b", values="r").loc[numeric, numeric]
    assert np.allclose(r, x.corr(), atol=1e-6, equal_nan=True)
    dropped = table(modelling.high_corr_drop).set_index("column_name").dropped
    left = [c for c in numeric if not dropped[c]]
    rest = x[left].corr().abs().to_numpy()
    np.fill_diagonal(rest, 0)
    assert np.nanmax(rest) <= 0.99 and dropped.sum() < len(numeric)


def test_scaled_rows_and_the_kernel_width(table, aligned):
    train, test, numeric = aligned
    scaled = table(modelling.scaled_features).set_index(PAIR)
    mean, sd = train[numeric].astype(float).mean(), train[numeric].astype(float).std()
    for part in (train, test):
        want = (part[numeric].astype(float) - mean) / sd
        assert np.allclose(scaled.loc[list(zip(part.key, part.product_id, strict=True)), numeric].astype(float), want, equal_nan=True)
    assert (scaled.set == "train").sum() == len(train) and len(scaled) == len(train) + len(test)
    norms = np.sqrt((table(modelling.spatial_sign)[numeric].astype(float).fillna(0) ** 2).sum(axis=1))
    assert np.allclose(norms[norms > 0], 1)
    x = scaled[scaled.set == "train"][numeric].astype(float).fillna(0).to_numpy()
    squares = (x**2).sum(axis=1)
    distances = (squares[:, None] + squares - 2 * x @ x.T)[np.triu_indices(len(x), 1)]
    want = 1 / np.percentile(distances[distances > 1e-9], [90, 50, 10])
    assert np.allclose(table(modelling.kernel_width).iloc[0].astype(float), want, rtol=0.1)


def test_item_and_customer_features(small, table):
    items, labels = table(features.item_features), table(products.normalize_attributes).set_index("product_id")
    assert items.product_id.is_unique and (items.pack_qty >= 0).all()
    for c in ("manufacturer", "brand"):
        assert items[c].tolist() == labels.loc[items.product_id, c].tolist()
        for label in items[c].unique():
            name = "".join(x if x.isascii() and x.isalnum() else "_" for x in label)
            assert name not in items or (items[name] == (items[c] == label)).all()
    people = table(features.customer_features)
    raw = run_sql(small, "SELECT DISTINCT customer_id, lower(trim(gender)) AS g, lower(trim(unsubscribe_all)) AS u FROM customers")
    raw = raw.drop_duplicates("customer_id", keep=False).set_index("customer_id")
    own = people[people.customer_id.isin(raw.index)]
    assert len(own) and own.gender.tolist() == [
        {"female": "genderFemale", "male": "genderMale"}.get(g, "genderUnk") for g in raw.loc[own.customer_id, "g"]
    ]
    assert own.opt_out.tolist() == ["optOutAllMarketing" + ("Yes" if u in ("yes", "1") else "No") for u in raw.loc[own.customer_id, "u"]]
    always = {"customer_id", "gender", "opt_out", "days_worn", "tenure"}
    assert all(people[c].nunique(dropna=False) > 1 for c in people.columns if c not in always)
    logs = table(modelling.log_features)
    assert rows(logs, PAIR) == rows(table(modelling.target_data), PAIR)
    for c, source, key in (("pack_qty", items, "product_id"), ("tenure", people, "customer_id")):
        want = logs[key].map(source.set_index(key)[c]).astype(float)
        assert np.allclose(logs[c].astype(float), want, equal_nan=True)
        assert np.allclose(logs[f"log_{c}"].astype(float), np.log1p(want.where(want > -1)), equal_nan=True)


def test_baselines(table, aligned):
    train, test, _ = aligned
    held = train[train.target == 1].groupby("customer_id").product_id.agg(set).to_dict()
    popularity = train[train.target == 1].drop_duplicates(["customer_id", "product_id"]).product_id.value_counts().to_dict()
    order = sorted(popularity, key=lambda p: (-popularity[p], p))
    popular, rated = [], {}
    for u in set(test.customer_id):
        mine = held.get(u, set())
        popular += [(u, n, p, popularity[p]) for n, p in enumerate(itertools.islice((p for p in order if p not in mine), 10), 1)]
        near = sorted((-len(mine & s) / len(mine | s), v) for v, s in held.items() if v != u and mine & s)[:25]
        for p in {p for _, v in near for p in held[v]} - mine:
            rated[u, p] = sum(s for s, v in near if p in held[v]) / sum(s for s, _ in near)
    assert sorted(popular) == sorted(table(models.baseline_popular).itertuples(index=False, name=None))
    ubcf = {(r.customer_id, r.product_id): r.rating for r in table(models.baseline_ubcf).itertuples()}
    assert ubcf == pytest.approx(rated)
    random = {(r.customer_id, r.product_id): r.rating for r in table(models.baseline_random).itertuples()}
    assert set(random) == set(zip(test.customer_id, test.product_id, strict=True)) and 0 <= min(random.values()) <= max(random.values()) < 1
    offered, scores = {(u, p) for u, _, p, _ in popular}, table(models.baseline_scores)
    assert rows(scores, PAIR) == rows(test, PAIR)
    for r in scores.itertuples():
        pair = r.customer_id, r.product_id
        assert (r.pred_popular, r.pred_random, r.pred_ubcf) == (pair in offered, random[pair], pytest.approx(rated.get(pair, 0)))


def test_training_job_writes_tables_of_the_given_size(spark, small, tmp_path):
    sizes = SampleSizes(earlier=10, new_buyers=2, top_products=8, new_candidates=2, negatives=3)
    counts = modelling.run_training_tables(spark, small, str(tmp_path), seed=3, sizes=sizes).collect()
    read = {name: spark.read.parquet(str(tmp_path / name)) for name in ("training", "test")}
    assert sum(r.rows for r in counts) == sum(t.count() for t in read.values())
    both = read["training"].select("customer_id", *PAIR, "target").union(read["test"].select("customer_id", *PAIR, "target"))
    assert 10 <= both.select("customer_id").distinct().count() <= 12
    assert both.where("target = 0").groupBy("key").count().agg(F.max("count")).first()[0] <= 3
    assert both.where("target = 0").select("product_id").distinct().count() <= 10


def test_features_of_offered_pairs_need_no_join_of_the_pairs_with_themselves(spark):
    offered = spark.createDataFrame([("c1|", "p1", "c1", 0, False), ("c1|", "p2", "c1", 0, False)], "key string, product_id string, customer_id string, target int, is_later boolean")
    scores = spark.createDataFrame([("brand", "c1", "b2", 0.5)], "grouping string, customer_id string, item string, score double")
    items = spark.createDataFrame([("p1", "brand", "b1"), ("p2", "brand", "b2")], "product_id string, grouping string, item string")
    packs = spark.createDataFrame([("p1", 30), ("p2", 90)], "product_id string, pack_qty int")
    tenure = spark.createDataFrame([("c1", 7), ("c2", 8)], "customer_id string, tenure int")
    table = mdl.with_features(mdl.cf_features(offered, scores, items), packs, tenure)
    assert sorted((r.product_id, r.score_brand, r.pack_qty, r.tenure) for r in table.collect()) == [("p1", 0.0, 30, 7), ("p2", 0.5, 90, 7)]
    # Such a join would send all pairs to every executor, by way of the driver.
    assert not [line for line in table._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [key#" in line]
