"""Marketing queries: order credit, abandoned baskets, reorder reminders, cohorts and offer quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import aggregates as agg
from basketry.operators import campaigns
from basketry.plans.orders import ORDER_SUMMARY_SQL
from basketry.plans.similarity import PAIRS_CTE, grouping_scores
from basketry.plans.sqltext import CLEAN_LINES_CTE, dmy_date, iso_date
from basketry.plans.workspace import DEFAULT_CUTOFF, workspace
from basketry.session import stage_folder
from basketry.sources.sinks import new_version, write_version


def order_attribution(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Each order with the web source that last brought its customer, to judge marketing spend."""
    ws = workspace(spark, folder)
    return campaigns.order_attribution(agg.order_summary(ws.lines()), ws.raw.web_hits, days)


ORDER_ATTRIBUTION_SQL = f"""WITH summary AS ({ORDER_SUMMARY_SQL}),
near AS (
  SELECT s.customer_id, s.order_no, h.hit_time, h.source_medium FROM summary s JOIN web_hits h
  ON trim(h.customer_id) = s.customer_id AND CAST(h.hit_time AS DATE) BETWEEN s.order_date - 30 AND s.order_date
  QUALIFY row_number() OVER (PARTITION BY s.customer_id, s.order_no ORDER BY h.hit_time DESC, h.source_medium) = 1
)
SELECT customer_id, order_no, order_date, value, source_medium, hit_time
FROM summary LEFT JOIN near USING (customer_id, order_no)"""


def abandoned_baskets(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Products put into the web basket and neither removed nor bought within a week, for follow-up e-mails."""
    ws = workspace(spark, folder)
    return campaigns.abandoned_baskets(ws.raw.web_hits, ws.lines(), days)


ABANDONED_BASKETS_SQL = f"""WITH {CLEAN_LINES_CTE},
h AS (
  SELECT DISTINCT trim(customer_id) AS customer_id, trim(event_label) AS product_id, hit_time,
    lower(trim(event_category)) AS kind FROM web_hits WHERE trim(customer_id) <> '' AND trim(event_label) <> ''
)
SELECT a.customer_id, a.product_id, a.hit_time AS added_at FROM h a WHERE a.kind = 'add-to-basket'
AND NOT EXISTS (SELECT 1 FROM h r WHERE r.customer_id = a.customer_id AND r.product_id = a.product_id
  AND r.kind = 'remove-from-basket' AND r.hit_time >= a.hit_time AND r.hit_time <= a.hit_time + INTERVAL 168 HOUR)
AND NOT EXISTS (SELECT 1 FROM h b WHERE b.customer_id = a.customer_id AND b.product_id = a.product_id
  AND b.kind = 'add-to-basket' AND b.hit_time > a.hit_time AND b.hit_time <= a.hit_time + INTERVAL 168 HOUR)
AND NOT EXISTS (SELECT 1 FROM clean_lines l WHERE l.customer_id = a.customer_id AND l.product_id = a.product_id
  AND l.order_date >= CAST(a.hit_time AS DATE) AND l.order_date <= CAST(a.hit_time AS DATE) + 7)"""


def run_reorder_reminders(
    spark: SparkSession, input_folder: str, output_folder: str, run_date: str = DEFAULT_CUTOFF, days: int = 7
) -> DataFrame:
    """Write the mailing list of the ``days`` from ``run_date`` as a new version below ``output_folder``."""
    ws = workspace(spark, input_folder)
    due = campaigns.reorder_reminders(ws.lines(), ws.raw.customers, ws.raw.mail_events, run_date, days)
    return spark.read.parquet(write_version(due, output_folder, new_version()))


def reorder_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """One week's mailing list of customers due to reorder a lens product, written below the checkpoint folder."""
    return run_reorder_reminders(spark, folder, stage_folder(spark, "reorder_reminders"))


REORDER_REMINDERS_SQL = f"""WITH {CLEAN_LINES_CTE},
p AS (SELECT customer_id, product_id, order_no, min(order_date) AS d, max(reminder_date) AS reminder
      FROM clean_lines WHERE is_lens GROUP BY ALL HAVING min(order_date) < DATE '2015-01-01'),
w AS (SELECT *, d - lag(d) OVER k AS gap, row_number() OVER (PARTITION BY customer_id, product_id
        ORDER BY d DESC, order_no DESC) AS back FROM p WINDOW k AS (PARTITION BY customer_id, product_id ORDER BY d, order_no)),
due AS (SELECT customer_id, product_id, max(d) AS last_order,
  coalesce(max(reminder) FILTER (WHERE back = 1), max(d) + CAST(floor(avg(gap) + 0.5) AS INTEGER)) AS due_date
  FROM w GROUP BY ALL),
profiles AS (SELECT trim(customer_id) AS customer_id, lower(trim(unsubscribe_all)) IN ('yes', '1') AS out FROM customers
  QUALIFY rank() OVER (PARTITION BY trim(customer_id) ORDER BY {iso_date('updated_at')} DESC NULLS LAST, updated_at DESC) = 1),
mails AS (SELECT trim(customer_id) AS customer_id, status FROM mail_events WHERE ({dmy_date('"Date"')}) IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY trim(customer_id) ORDER BY {dmy_date('"Date"')} DESC) = 1)
SELECT * FROM due WHERE due_date >= DATE '2015-01-01' AND due_date < DATE '2015-01-08'
AND customer_id IN (SELECT customer_id FROM profiles)
AND customer_id NOT IN (SELECT customer_id FROM profiles WHERE out AND customer_id IS NOT NULL)
AND customer_id NOT IN (SELECT customer_id FROM mails
  WHERE status IN ('Unsubscribed', 'HardBounced', 'Suppressed') AND customer_id IS NOT NULL)"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers won in each month order again in later months, and what they spend."""
    return campaigns.cohort_retention(workspace(spark, folder).lines())


COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES_CTE},
l AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, line_total,
        CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort FROM clean_lines),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM l GROUP BY ALL),
grid AS (SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM l)))) AS m FROM sizes)
SELECT g.cohort, CAST(g.m AS INTEGER) AS months_since, g.cohort_size, count(DISTINCT l.customer_id) AS customers,
  coalesce(sum(l.line_total), 0.0) AS revenue
FROM grid g LEFT JOIN l ON l.cohort = g.cohort AND date_diff('month', g.cohort, l.month) = g.m GROUP BY ALL"""


def recommendation_quality(
    spark: SparkSession, folder: str, k: int = 10, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """How often customers later buy the new products offered to them, against offering the most popular ones."""
    ws = workspace(spark, folder, cutoff)
    pairs = ws.pairs()
    return campaigns.recommendation_quality(pairs, grouping_scores(pairs, "product"), ws.kept_lines(), cutoff, k)


RECOMMENDATION_QUALITY_SQL = f"""WITH {PAIRS_CTE},
held AS (SELECT customer_id, item FROM pairs WHERE grouping = 'product'),
targets AS (
  SELECT DISTINCT customer_id, product_id AS item FROM kept_lines
  WHERE order_date >= DATE '2015-01-01' AND order_date < DATE '2016-01-01'
  AND customer_id IN (SELECT customer_id FROM held)
  AND (customer_id, product_id) NOT IN (SELECT (customer_id, item) FROM held)
),
judged AS (SELECT customer_id, count(*) AS targets FROM targets GROUP BY ALL),
offers AS (
  SELECT 'affinity' AS recommender, customer_id, item, round(score, 12) AS worth FROM scores WHERE grouping = 'product'
  UNION ALL
  SELECT 'popular', customer_id, item, holders FROM judged, (SELECT item, count(*) AS holders FROM held GROUP BY ALL)
),
lists AS (
  SELECT recommender, customer_id, item FROM offers WHERE customer_id IN (SELECT customer_id FROM judged)
  AND (customer_id, item) NOT IN (SELECT (customer_id, item) FROM held)
  QUALIFY row_number() OVER (PARTITION BY recommender, customer_id ORDER BY worth DESC, item) <= 10
),
found AS (SELECT recommender, customer_id, count(*) AS hits FROM lists JOIN targets USING (customer_id, item) GROUP BY ALL),
names(recommender) AS (VALUES ('affinity'), ('popular'))
SELECT recommender, count(customer_id) AS customers,
  avg(CASE WHEN customer_id IS NOT NULL THEN CAST(coalesce(hits, 0) > 0 AS INTEGER) END) AS hit_rate,
  avg(CASE WHEN customer_id IS NOT NULL THEN coalesce(hits, 0) / 10 END) AS precision,
  avg(coalesce(hits, 0) / targets) AS recall,
  CASE WHEN count(customer_id) > 0 THEN (SELECT count(DISTINCT item) FROM lists l WHERE l.recommender = names.recommender)
    / (SELECT count(DISTINCT item) FROM held) END AS coverage
FROM names LEFT JOIN judged ON true LEFT JOIN found USING (recommender, customer_id) GROUP BY recommender"""
