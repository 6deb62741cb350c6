"""Marketing jobs, export checks and the CSV hand-over: reference SQL and hand-worked cases."""

import datetime as dt

import pytest
from oracle import assert_same

from basketry.operators import campaigns
from basketry.plans import campaigns as plans
from basketry.plans import exports
from basketry.sources.sinks import new_version, read_csv, read_latest, write_csv, write_version

CASES = [
    (plans.order_attribution, plans.ORDER_ATTRIBUTION_SQL),
    (plans.abandoned_baskets, plans.ABANDONED_BASKETS_SQL),
    (plans.reorder_reminders, plans.REORDER_REMINDERS_SQL),
    (plans.cohort_retention, plans.COHORT_RETENTION_SQL),
    (plans.recommendation_quality, plans.RECOMMENDATION_QUALITY_SQL),
    (exports.export_validation, exports.EXPORT_VALIDATION_SQL),
]

HIT = "customer_id string, event_label string, event_category string, hit_time timestamp_ntz, source_medium string"
LINE = "customer_id string, product_id string, order_no string, order_date date, reminder_date date, is_lens boolean"


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_basket_is_abandoned_only_until_something_follows(spark):
    noon = dt.datetime(2014, 5, 1, 12)
    week = dt.timedelta(days=7)
    tick = dt.timedelta(microseconds=1)
    hits = [
        ("removed at once", noon, "add-to-basket"), ("removed at once", noon, "remove-from-basket"),
        ("removed in time", noon, " Add-To-Basket "), ("removed in time", noon + week, "remove-from-basket"),
        ("removed late", noon, "add-to-basket"), ("removed late", noon + week + tick, "remove-from-basket"),
        ("removed before", noon, "add-to-basket"), ("removed before", noon - tick, "remove-from-basket"),
        ("added again", noon, "add-to-basket"), ("added again", noon + week, "add-to-basket"),
        ("bought", noon, "add-to-basket"), ("bought late", noon, "add-to-basket"), ("bought before", noon, "add-to-basket"),
        (" ", noon, "add-to-basket"), (None, noon, "add-to-basket"),
    ]
    web = spark.createDataFrame([("c", product, kind, at, "s") for product, at, kind in hits] * 2, HIT)
    orders = [("bought", 1), ("bought late", 9), ("bought before", -1)]
    lines = spark.createDataFrame(
        [("c", p, "o", dt.date(2014, 4, 30) + dt.timedelta(days=d), None, True) for p, d in orders], LINE
    )
    got = {(r.product_id, r.added_at) for r in campaigns.abandoned_baskets(web, lines).collect()}
    assert got == {
        ("removed late", noon), ("removed before", noon), ("added again", noon + week),
        ("bought late", noon), ("bought before", noon),
    }


def test_order_is_credited_to_latest_hit_up_to_its_day(spark):
    orders = spark.createDataFrame(
        [("c", "1", dt.date(2014, 5, 31), 5.0), ("c", "2", dt.date(2014, 5, 31), 6.0), ("c", "3", dt.date(2014, 7, 1), 7.0)],
        "customer_id string, order_no string, order_date date, value double",
    )
    evening = dt.datetime(2014, 5, 31, 23)
    hits = spark.createDataFrame([
        ("c", None, "x", dt.datetime(2014, 5, 2), "old"), (" c ", None, "x", evening, "b"), ("c", None, "x", evening, "a"),
    ], HIT)
    got = {r.order_no: (r.source_medium, r.hit_time) for r in campaigns.order_attribution(orders, hits).collect()}
    assert got == {"1": ("a", evening), "2": ("a", evening), "3": (None, None)}


def test_reminders_use_mean_interval_and_respect_opt_outs(spark):
    day = dt.date(2014, 12, 1)
    bought = [(c, "p", n, day + dt.timedelta(days=d), None, True)
              for c in ("ok", "out", "bounced", "stranger") for n, d in (("1", 0), ("2", 10), ("3", 21))]
    lines = spark.createDataFrame(bought + [("ok", "once", "4", day, None, True)], LINE)
    profile = "customer_id string, updated_at string, unsubscribe_all string"
    customers = spark.createDataFrame([
        ("ok", "2013-01-01", "yes"), ("ok", "2014-01-01", "no"), ("out", "2014-01-01", " YES "), ("bounced", "2014-01-01", ""),
    ], profile)
    mail = spark.createDataFrame([
        ("bounced", "02/01/2014", "HardBounced"), ("bounced", "02/01/2014", "Subscribed"),
        ("ok", "02/01/2014", "Unsubscribed"), ("ok", "01/02/2014", "Subscribed"), ("ok", "no date", "Suppressed"),
    ], "customer_id string, Date string, status string")
    got = [tuple(r) for r in campaigns.reorder_reminders(lines, customers, mail, "2015-01-01").collect()]
    # 21 days over two gaps are 10.5, rounded up to 11.
    assert got == [("ok", "p", dt.date(2014, 12, 22), dt.date(2015, 1, 2))]


def test_csv_keeps_text_numbers_and_times(spark, tmp_path):
    # Made-up text with everything that CSV readers tend to lose.
    texts = [None, "", " ", " a ", "a,b", '"', '""', "\\", '\\"', "l1\nl2", "l1\r\nl2", "\r", "\x00", " \U0001F600", "null", "#"]
    at = dt.datetime(2014, 5, 1, 12, 0, 0, 123456)
    rows = [(t, 0.1 + i / 3, at, t) for i, t in enumerate(texts)] + [(None, None, None, None)] * 2
    table = spark.createDataFrame(rows, "a string, n double, at timestamp_ntz, b string")
    stored = read_csv(spark, write_csv(table, str(tmp_path / "t"), new_version()), table.schema)
    assert tuple(exports.compare_tables(table, stored).first()) == (len(rows), len(rows), 0)
    assert exports.compare_tables(table, stored.where("a <> ''")).first().differing > 0


def test_tables_are_compared_without_a_shuffle_of_whole_rows(spark):
    schema = "a string, b string"
    left, right = spark.createDataFrame([("x", None)] * 2, schema), spark.createDataFrame([("x", None), (None, "x")], schema)
    compared = exports.compare_tables(left, right)
    assert tuple(compared.first()) == (2, 2, 2)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_hash0" in plan and "hashpartitioning(a#" not in plan


def test_csv_handover_reads_back_ten_equal_tables(spark, odd):
    report = exports.csv_handover(spark, odd).collect()
    assert len(report) == 10
    assert all(r.rows_read == r.rows_written > 0 and r.differing == 0 for r in report)


def test_newest_version_wins_within_one_second(spark, tmp_path):
    path = str(tmp_path / "t")
    for n in range(5):
        write_version(spark.range(n, n + 1).coalesce(1), path, new_version())
        assert read_latest(spark, path).first().id == n
