"""Hand-worked cases and laws of the operators, on small rows built here."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from basketry.operators import attributes as attr
from basketry.operators import cf, cleaning, evaluation, features, modelling, sampling
from basketry.operators.ordering import global_row_number, global_running_sums

PAIRS = [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u2", "c"), ("u3", "a"), ("u4", "c")]


def pairs_df(spark, rows=PAIRS, grouping="g"):
    return spark.createDataFrame([(grouping, u, i) for u, i in rows], "grouping string, customer_id string, item string")


def test_cosine_hand_worked(spark):
    cos = {(r.item_i, r.item_j): r.sim for r in cf.item_cosine(pairs_df(spark)).collect()}
    assert cos[("a", "b")] == pytest.approx(2 / math.sqrt(6))
    assert cos[("a", "c")] == pytest.approx(1 / math.sqrt(6))
    assert cos[("b", "c")] == pytest.approx(0.5)
    for x in "abc":
        assert cos[(x, x)] == pytest.approx(1.0, abs=1e-12)
    for (i, j), s in cos.items():
        assert cos[(j, i)] == pytest.approx(s)
        assert 0 < s <= 1 + 1e-12


def test_scores_hand_worked(spark):
    p = pairs_df(spark)
    scores = {(r.customer_id, r.item): r.score for r in cf.cf_scores(p, cf.top_neighbours(cf.item_cosine(p))).collect()}
    assert scores[("u1", "c")] == pytest.approx(0.475959, abs=1e-6)
    assert scores[("u4", "a")] == pytest.approx(0.183503, abs=1e-6)
    for item in "abc":
        assert scores[("u2", item)] == pytest.approx(1.0)
    assert all(0 < s <= 1 for s in scores.values())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_terms_are_summed_where_they_arise(spark):
    pairs = pairs_df(spark)
    plan = _plan(cf.cf_scores(pairs, cf.top_neighbours(cf.item_cosine(pairs)).checkpoint()))
    # Only held items are dealt out by customer, not the terms of each customer and item.
    assert re.search(r"hashpartitioning\(grouping#\d+, customer_id#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(grouping#\d+, customer_id#\d+, item_i", plan)


def test_affinity_features_are_looked_up_once_for_a_customer_and_product(spark):
    target = spark.createDataFrame(
        [(f"u|{i}", "p", "u", i % 2, False) for i in range(4)] + [("v|9", "p", "v", 1, True)],
        "key string, product_id string, customer_id string, target int, is_later boolean",
    )
    scores = spark.createDataFrame([("brand", "u", "b", 0.25)], "grouping string, customer_id string, item string, score double")
    items = spark.createDataFrame([("p", "brand", "b"), ("p", "lens", "x")], "product_id string, grouping string, item string")
    table = modelling.cf_features(target, scores, items)
    got = {r.key: (r.target, r.score_brand, r.score_lens) for r in table.collect()}
    assert got == {**{f"u|{i}": (i % 2, 0.25, 0.0) for i in range(4)}, "v|9": (1, 0.0, 0.0)}
    # Orders of one customer and product are not joined to the scores one by one.
    assert not re.search(r"Aggregate\(keys=\[key#", _plan(table))


def test_equal_rows_are_paired_once_for_the_kernel_width(spark, monkeypatch):
    # 1,650 rows of value 0 and 150 of each value from 1 to 9.
    value = F.when(F.col("id") < 1500, 0).otherwise(F.col("id") % 10).cast("double")
    rows = spark.range(3000).select(F.col("id").cast("string").alias("key"), F.lit("p").alias("product_id"), value.alias("a"))
    sizes, number = [], modelling.global_row_number
    monkeypatch.setattr(modelling, "global_row_number", lambda df, *args, **more: sizes.append(df.count()) or number(df, *args, **more))
    width = modelling.kernel_width(rows, ["a"], rounds=400).first()
    assert sizes[0] <= 20
    assert tuple(width) == pytest.approx((1 / 64, 1 / 16, 1), rel=1e-3)


def test_top_neighbours_tie_keeps_smallest_names(spark):
    # 13 items all bought by the same two customers: every similarity ties at 1.
    items = [f"i{k:02d}" for k in range(13)]
    rows = [(u, i) for u in ("u1", "u2") for i in items]
    nb = cf.top_neighbours(cf.item_cosine(pairs_df(spark, rows)), 11)
    got = sorted(r.item_j for r in nb.where(F.col("item_i") == "i05").collect())
    assert got == items[:11]


def test_auc_with_tie(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0)], "score double, obs int")
    row = evaluation.auc(df).first()
    assert (row.positives, row.negatives) == (2, 2)
    assert row.auc == pytest.approx(0.875)
    rev = evaluation.auc(df.withColumn("score", -F.col("score"))).first().auc
    assert rev == pytest.approx(1 - 0.875)


def test_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 1)], "score double, obs int")
    assert evaluation.auc(df).first().auc is None


def test_roc_and_report(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0)], "score double, obs int")
    roc = sorted(evaluation.roc_curve(df).collect(), key=lambda r: -r.cutoff)
    assert roc[0].cutoff == math.inf and roc[0].sens == 0 and roc[0].spec == 1
    assert roc[-1].sens == 1
    sens = [r.sens for r in roc]
    spec = [r.spec for r in roc]
    assert sens == sorted(sens) and spec == sorted(spec, reverse=True)
    rep = evaluation.auc_report(df).first()
    assert rep.auc == 0.875
    assert rep.cut_max_sum == 0.9 and rep.cut_min_gap == 0.9
    assert rep.min_error == 0.25 and rep.cut_min_error == 0.9


def test_delong_interval_brackets_auc(spark):
    rows = [(i / 50.0, int(i % 3 == 0 or i > 35)) for i in range(50)]
    df = spark.createDataFrame(rows, "score double, obs int")
    ci = evaluation.auc_ci(df).first()
    assert ci.lower <= ci.auc <= ci.upper
    pos = [s for s, o in rows if o == 1]
    neg = [s for s, o in rows if o == 0]
    v = [sum((p > n) + 0.5 * (p == n) for n in neg) / len(neg) for p in pos]
    w = [sum((p > n) + 0.5 * (p == n) for p in pos) / len(pos) for n in neg]
    a = sum(v) / len(v)
    var = (sum((x - a) ** 2 for x in v) / (len(v) - 1)) / len(v) + (sum((x - a) ** 2 for x in w) / (len(w) - 1)) / len(w)
    assert ci.auc == pytest.approx(a)
    assert ci.lower == pytest.approx(max(0.0, a - 1.959964 * math.sqrt(var)))


def test_confusion_and_histogram(spark):
    df = spark.createDataFrame([(1, 1, 0.95), (1, 0, 0.2), (0, 0, 0.0), (0, 1, 1.0)], "obs int, pred int, prob double")
    c = evaluation.confusion_matrix(df).first()
    assert (c.tp, c.fp, c.tn, c.fn) == (1, 1, 1, 1)
    assert c.accuracy == 0.5 and c.kappa == pytest.approx(0.0)
    h = {(r.label, r.bin): r.rows for r in evaluation.score_histogram(df).collect()}
    assert len(h) == 40
    assert h[("Purchase", 20)] == 1 and h[("Not purchase", 20)] == 1 and h[("Not purchase", 1)] == 1


def test_zero_variance_examples(spark):
    df = spark.createDataFrame([(1, 1, None, 0), (1, 1, None, 1), (1, None, None, 1)], "a int, b int, c int, d int")
    assert features.varying_columns(df, ["a", "b", "c", "d"]) == ["b", "d"]


def test_date_parts_example(spark):
    df = spark.createDataFrame([("x", dt.date(2015, 3, 1), dt.date(2015, 3, 11))], "customer_id string, first_order_date date, last_order_date date")
    r = features.customer_date_parts(df).first()
    assert (r.first_year, r.first_month, r.first_day, r.first_weekday, r.first_yearday) == (2015, 3, 1, 1, 60)
    assert r.tenure == 10


def raw_line(order_no="1000", customer="7", product="p1", date="2014-09-02", line=1, loaded="2014-09-03 00:00:00"):
    return (
        "s", order_no, customer, product, line, date, date, None, None, 1, "10.5", "0", "Web", "Card", "1",
        dt.datetime.fromisoformat(loaded),
    )


def raw_df(spark, rows):
    from basketry.sources.raw import RAW_SCHEMAS

    return spark.createDataFrame(rows, RAW_SCHEMAS["txn_lines"])


def test_junk_filter(spark):
    rows = [
        raw_line(order_no="90"), raw_line(order_no=""), raw_line(customer="NULL"), raw_line(customer="-1"),
        raw_line(date=None), raw_line(product="GB"), raw_line(order_no="25", line=2), raw_line(order_no="1001"),
    ]
    clean = cleaning.clean_transactions(raw_df(spark, rows)).collect()
    assert sorted(r.order_no for r in clean) == ["1001", "25"]
    report = {r.rule: r.rows for r in cleaning.junk_counts(raw_df(spark, rows)).collect()}
    assert report == {"order_no": 2, "customer_id": 2, "order_date": 1, "product_id": 1, "superseded": 0}


def test_latest_load_wins(spark):
    rows = [raw_line(loaded="2014-09-03 00:00:00"), raw_line(product="p2", loaded="2014-09-06 00:00:00")]
    clean = cleaning.clean_transactions(raw_df(spark, rows)).collect()
    assert [(r.product_id, r.line_total, r.is_lens) for r in clean] == [("p2", 10.5, True)]


def test_order_exclusion(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "c1", "d1", dt.date(2014, 1, 1)), ("o1", 2, "c1", "m1", dt.date(2014, 1, 1)),
         ("o2", 1, "c2", "d1", dt.date(2014, 1, 2)), ("o3", 1, "c3", "zz", dt.date(2014, 1, 2))],
        "order_no string, line_no int, customer_id string, product_id string, order_date date",
    )
    products = spark.createDataFrame([("d1", "Dailies"), ("m1", "Monthlies ")], "product_id string, category string")
    kept = sorted(r.order_no for r in cleaning.exclude_orders(lines, products).collect())
    assert kept == ["o2", "o3"]
    none_match = spark.createDataFrame([("d1", "Dailies")], "product_id string, category string")
    assert cleaning.exclude_orders(lines, none_match).count() == 4


def test_date_parsing(spark):
    from basketry.functions.columns import parse_dmy_date, parse_int_date, parse_iso_date

    df = spark.createDataFrame([("2014-09-02", "02/09/2014", 20140902), ("2015-02-31", "31/02/2015", 20150231), ("x", "2014-09-02", 0)], "a string, b string, c int")
    rows = df.select(parse_iso_date("a").alias("a"), parse_dmy_date("b").alias("b"), parse_int_date("c").alias("c")).collect()
    assert rows[0] == (dt.date(2014, 9, 2),) * 3
    assert rows[1] == (None, None, None) and rows[2] == (None, None, None)


def test_labels_ignore_case_spaces_punctuation(spark):
    df = spark.createDataFrame([("1", "Opti-Soft", "x", "MONTHLIES ", "", None)], "product_id string, brand string, manufacturer string, category string, type string, product_lifecycle string")
    r = df.select(attr.brand_label().alias("b"), attr.category_group().alias("c"), attr.lens_label().alias("l"), attr.lifecycle_label().alias("f")).first()
    assert (r.b, r.c, r.l, r.f) == ("brand.optisoft", "cat.nondailies", "lens.nonLens", "lifecycle.unk")
    df2 = spark.createDataFrame([("optisoft ",)], "brand string")
    assert df2.select(attr.brand_label()).first()[0] == "brand.optisoft"


def test_cost_buckets_edges(spark):
    df = spark.createDataFrame([("a", "-1"), ("b", "0"), ("c", "2.5"), ("d", "4.99"), ("e", "25"), ("f", "1,234.50")], "product_id string, average_cost string")
    got = {r.product_id: (r.bucket, r.bucket_label) for r in attr.cost_buckets(df).collect()}
    assert got["a"] == (0, "cost.lt0") and got["b"] == (1, "cost.0-0.5") and got["c"] == (6, "cost.2.5-5")
    assert got["d"] == (6, "cost.2.5-5") and got["e"] == (11, "cost.ge25") and got["f"] == (1, "cost.0-0.5")


def test_negative_sampling_laws(spark):
    pos = spark.createDataFrame([("k1", "a"), ("k2", "b"), ("k2", "c")], "key string, product_id string")
    cands = ["a", "b", "c", "d", "e"]
    neg = sampling.negative_samples(pos, cands, k=3, seed=7)
    rows = neg.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, []).append(r.product_id)
    assert 2 <= len(by_key["k1"]) <= 3 and "a" not in by_key["k1"]
    assert all(len(v) == len(set(v)) for v in by_key.values())
    again = sampling.negative_samples(pos.repartition(3), cands, k=3, seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_global_ordering_helpers(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 2).alias("g"), F.lit(1).alias("one"))
    numbered = global_row_number(df, [F.col("id").desc()], group_cols=["g"], name="pos", partitions=7)
    for g in (0, 1):
        pos = sorted(r.pos for r in numbered.where(F.col("g") == g).collect())
        assert pos == list(range(1, 2501))
    top = numbered.where((F.col("g") == 0) & (F.col("pos") == 1)).first()
    assert top.id == 4998
    sums = global_running_sums(df, [F.col("id").asc()], ["one"], partitions=5)
    assert all(r.cum_one == r.id + 1 for r in sums.collect())
