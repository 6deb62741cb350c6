"""What marketing works with: order credit, abandoned baskets, reorder reminders,
customer cohorts and the quality of the recommendations.

Events of different tables are put in order by one window over their union, so a
customer's hits and orders are shuffled and sorted once and never paired up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import parse_dmy_date, parse_iso_date
from basketry.operators import cf
from basketry.operators.joins import broadcast_if_small
from basketry.operators.ordering import global_row_number
from basketry.operators.web import ADD, REMOVE, category

#: E-mail events after which a customer gets no more mail.
BLOCKING_MAIL_EVENTS = ("Unsubscribed", "HardBounced", "Suppressed")


def order_attribution(orders: DataFrame, hits: DataFrame, days: int = 30) -> DataFrame:
    """Credit each order to the customer's latest web hit of the ``days`` before it or of its own day.

    ``orders`` holds customer_id, order_no, order_date and value. Of hits at the same
    time the smallest source counts. Hits are first reduced to the last one of each
    customer and day, and orders to their days, so that a customer with very many of
    either brings at most one row a day to the window.
    """
    customer = F.trim("customer_id").alias("customer_id")
    moments = hits.where(F.col("customer_id").isNotNull()).groupBy(customer, "hit_time").agg(
        F.min("source_medium").alias("source_medium")
    )
    last_of_day = moments.groupBy("customer_id", F.to_date("hit_time").alias("day")).agg(
        F.max(F.struct("hit_time", "source_medium")).alias("hit")
    )
    order_days = orders.select("customer_id", F.col("order_date").alias("day")).distinct()
    both = last_of_day.withColumn("ordered", F.lit(False)).unionByName(
        order_days.withColumn("ordered", F.lit(True)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("customer_id").orderBy("day", "ordered").rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        both.withColumn("hit", F.last("hit", ignorenulls=True).over(so_far))
        .where(F.col("ordered") & (F.to_date("hit.hit_time") >= F.date_sub("day", days)))
        .select("customer_id", F.col("day").alias("order_date"), "hit.source_medium", "hit.hit_time")
    )
    return orders.select("customer_id", "order_no", "order_date", "value").join(
        credited, ["customer_id", "order_date"], "left"
    ).select("customer_id", "order_no", "order_date", "value", "source_medium", "hit_time")


def abandoned_baskets(hits: DataFrame, lines: DataFrame, days: int = 7) -> DataFrame:
    """Basket adds that no removal, later add or purchase of the same product followed within ``days``.

    Going back in time through a customer's events with one product, the event seen
    last is the next one that follows. A purchase has a day only and counts as made
    at the end of it.
    """
    key = [F.trim("customer_id").alias("customer_id"), F.trim("event_label").alias("product_id")]
    web = hits.where(category().isin(ADD, REMOVE)).select(
        *key, F.col("hit_time").alias("at"), (category() == ADD).alias("added")
    ).where("customer_id <> '' AND product_id <> ''").distinct()
    bought = lines.select("customer_id", "product_id", "order_date").distinct().select(
        "customer_id", "product_id",
        (F.date_add("order_date", 1).cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND")).alias("at"),
        F.lit(False).alias("added"), "order_date",
    )
    events = web.withColumn("web_at", F.col("at")).unionByName(bought, allowMissingColumns=True)
    later = (
        Window.partitionBy("customer_id", "product_id").orderBy(F.desc("at"), "added")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    followed = events.select(
        "customer_id", "product_id", "at", "added",
        F.last("web_at", ignorenulls=True).over(later).alias("next_web"),
        F.last("order_date", ignorenulls=True).over(later).alias("next_order"),
    )
    touched = F.col("next_web") <= F.col("at") + F.expr(f"INTERVAL '{int(days)}' DAY")
    ordered = F.col("next_order") <= F.date_add(F.to_date("at"), days)
    return followed.where(
        F.col("added") & ~F.coalesce(touched, F.lit(False)) & ~F.coalesce(ordered, F.lit(False))
    ).select("customer_id", "product_id", F.col("at").alias("added_at"))


def mailable_customers(customers: DataFrame, mail: DataFrame) -> DataFrame:
    """Ids of customers with a profile whose newest profile and latest e-mail day allow mail."""
    customer = F.trim("customer_id").alias("customer_id")
    opted_out = F.lower(F.trim("unsubscribe_all")).isin("yes", "1")
    newest = F.max(F.struct(
        parse_iso_date("updated_at").alias("day"), "updated_at", F.coalesce(opted_out, F.lit(False)).alias("out")
    ))
    willing = customers.groupBy(customer).agg(newest.alias("newest")).where("NOT newest.out").select("customer_id")
    blocked = F.coalesce(F.col("status").isin(*BLOCKING_MAIL_EVENTS), F.lit(False)).alias("blocked")
    latest = F.max(F.struct("day", "blocked")).alias("latest")
    unreachable = (
        mail.select(customer, parse_dmy_date("Date").alias("day"), blocked)
        .where(F.col("day").isNotNull())
        .groupBy("customer_id").agg(latest).where("latest.blocked").select("customer_id")
    )
    return willing.join(unreachable, "customer_id", "left_anti")


def reorder_reminders(
    lines: DataFrame, customers: DataFrame, mail: DataFrame, run_date: str, days: int = 7
) -> DataFrame:
    """Lens products that customers are due to reorder in the ``days`` from ``run_date``.

    A product is due on the reminder date of its last purchase, or, without one, after
    the customer's mean number of days between purchases. A product bought once without
    a reminder is never due.
    """
    start = dt.date.fromisoformat(run_date)
    purchases = lines.where("is_lens").groupBy("customer_id", "product_id", "order_no").agg(
        F.min("order_date").alias("order_date"), F.max("reminder_date").alias("reminder")
    ).where(F.col("order_date") < F.lit(start))
    habits = purchases.groupBy("customer_id", "product_id").agg(
        F.max(F.struct("order_date", "order_no", "reminder")).alias("last"),
        F.min("order_date").alias("first_order"),
        (F.count(F.lit(1)) - 1).alias("gaps"),
    )
    mean_days = F.round(F.try_divide(F.datediff("last.order_date", "first_order"), F.col("gaps"))).cast("int")
    due = habits.select(
        "customer_id", "product_id", F.col("last.order_date").alias("last_order"),
        F.coalesce("last.reminder", F.date_add("last.order_date", mean_days)).alias("due_date"),
    ).where((F.col("due_date") >= F.lit(start)) & (F.col("due_date") < F.lit(start + dt.timedelta(days=days))))
    return due.join(mailable_customers(customers, mail), "customer_id", "left_semi")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month in which customers first ordered: how many order again, and for how much, in each later month."""
    monthly = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("line_total").alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    active = monthly.select("month", "revenue", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    last_month = lines.select(F.trunc(F.max("order_date"), "month")).scalar()
    sizes = active.where(F.col("month") == F.col("cohort")).select(
        "cohort", F.col("customers").alias("cohort_size"),
        F.explode(F.sequence("cohort", last_month, F.expr("INTERVAL '1' MONTH"))).alias("month"),
    )
    return sizes.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def popular_unheld(held: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with most holders that each of ``customers`` does not hold.

    ``held`` has distinct (customer_id, item) rows. A customer who holds h products finds
    the list among the first h + k of the common ranking.
    """
    holders = held.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    ranking = global_row_number(holders, [F.desc("holders"), F.asc("item")], name="place").select("place", "item")
    counts = held.join(customers, "customer_id", "left_semi").groupBy("customer_id").agg(F.count(F.lit(1)).alias("h"))
    places = counts.select("customer_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("h") + k)).alias("place"))
    offered = places.join(broadcast_if_small(ranking), "place").join(held, ["customer_id", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= k).select("customer_id", "item")


def recommendation_quality(
    pairs: DataFrame, scores: DataFrame, kept_lines: DataFrame, cutoff: str, k: int = 10
) -> DataFrame:
    """How well the ``k`` products offered to customers foresee what they newly buy in the year from ``cutoff``.

    Compares the affinity scores with offering everybody the most popular products.
    ``pairs`` and ``scores`` come from purchases before the cut-off. Scores are compared
    at 12 decimals, so that sums in another order leave ties as ties.
    """
    held = pairs.where(F.col("grouping") == "product").select("customer_id", "item")
    start = F.lit(cutoff).cast("date")
    bought = kept_lines.where((F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 12)))
    targets = (
        bought.select("customer_id", F.col("product_id").alias("item")).distinct()
        .join(held, ["customer_id", "item"], "left_anti")
        .join(held, "customer_id", "left_semi")
    )
    judged = targets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("targets"))
    ids = judged.select("customer_id")
    rounded = scores.join(ids, "customer_id", "left_semi").withColumn("score", F.round("score", 12))
    affinity = cf.recommend_top_items(pairs, rounded, "product", k).select("customer_id", "item")
    offers = affinity.withColumn("recommender", F.lit("affinity")).unionByName(
        popular_unheld(held, ids, k).withColumn("recommender", F.lit("popular"))
    )
    hits = offers.join(targets, ["customer_id", "item"]).groupBy("recommender", "customer_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    names = F.explode(F.array(F.lit("affinity"), F.lit("popular"))).alias("recommender")
    found = F.coalesce("hits", F.lit(0))
    quality = judged.select("customer_id", "targets", names).join(hits, ["recommender", "customer_id"], "left").groupBy(
        "recommender"
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((found > 0).cast("int")).alias("hit_rate"),
        F.avg(found / F.lit(k)).alias("precision"),
        F.avg(found / F.col("targets")).alias("recall"),
    )
    offered = offers.groupBy("recommender").agg(F.countDistinct("item").alias("offered"))
    all_held = held.select(F.countDistinct("item")).scalar()
    coverage = F.when(F.col("customers") > 0, F.try_divide(F.coalesce("offered", F.lit(0)), all_held))
    both = held.sparkSession.createDataFrame([("affinity",), ("popular",)], "recommender string")
    return both.join(quality, "recommender", "left").join(offered, "recommender", "left").select(
        "recommender", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "hit_rate", "precision", "recall", coverage.alias("coverage"),
    )
