"""Customer and item feature queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import features as feat
from basketry.plans.sqltext import KEPT_LINES_CTE, iso_date
from basketry.plans.workspace import workspace


def customer_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of first and last order date and tenure per profiled customer."""
    return feat.customer_date_parts(workspace(spark, folder).clean_customers())


def _parts_sql(prefix: str, c: str) -> str:
    return (
        f"CAST(year({c}) AS INTEGER) AS {prefix}_year, CAST(month({c}) AS INTEGER) AS {prefix}_month, "
        f"CAST(day({c}) AS INTEGER) AS {prefix}_day, CAST(dayofweek({c}) + 1 AS INTEGER) AS {prefix}_weekday, "
        f"CAST(dayofyear({c}) AS INTEGER) AS {prefix}_yearday"
    )


CUSTOMER_DATE_PARTS_SQL = f"""WITH {KEPT_LINES_CTE},
latest AS (
  SELECT customer_id, {iso_date('first_order_date')} AS f, {iso_date('last_order_date')} AS l FROM customers
  WHERE customer_id IN (SELECT customer_id FROM kept_lines)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {iso_date('updated_at')} DESC NULLS LAST, updated_at DESC) = 1
)
SELECT customer_id, {_parts_sql('first', 'f')}, {_parts_sql('last', 'l')}, CAST(l - f AS INTEGER) AS tenure FROM latest"""


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded answers, date parts, tenure and one-hot indicators; constant columns dropped."""
    return workspace(spark, folder).customer_features()


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised labels, pack quantity, composites and one-hot indicators; constant columns dropped."""
    return workspace(spark, folder).item_features()
