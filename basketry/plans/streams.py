"""Stream and incremental-merge queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.sqltext import CLEAN_LINES_CTE
from basketry.plans.workspace import workspace
from basketry.session import stage_folder
from basketry.sources.sinks import new_version
from basketry.streaming import incremental, web_activity


def web_activity_stream(spark: SparkSession, folder: str, allowed_delay_hours: int = 48) -> DataFrame:
    """Daily de-duplicated web events per category from the web-hit export read as a stream."""
    run = stage_folder(spark, f"web_activity-{new_version()}")
    web_activity.stream_web_hits(
        spark, folder, f"{run}/out", f"{run}/checkpoint", allowed_delay_hours, file_glob="web_hits.parquet*"
    )
    return web_activity.web_activity_result(spark, f"{run}/out")


WEB_ACTIVITY_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_hits),
ok AS (SELECT * FROM d WHERE received_at <= hit_time + INTERVAL 48 HOUR)
SELECT CAST(hit_time AS DATE) AS event_date, lower(trim(event_category)) AS event_category,
  count(*) AS events, count(DISTINCT customer_id) AS customers
FROM ok GROUP BY ALL"""


def incremental_transactions(spark: SparkSession, folder: str, step_days: int = 90) -> DataFrame:
    """The clean line table kept current by merging raw lines in load-time increments."""
    store = stage_folder(spark, f"lines_store-{new_version()}")
    raw = workspace(spark, folder).raw.txn_lines
    return incremental.catch_up(spark, raw, store, step_days)


INCREMENTAL_TRANSACTIONS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_lines"
