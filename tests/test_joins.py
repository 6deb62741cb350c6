"""Joins and plans that keep a heavy key from one task, on rows made up for these tests."""

from pyspark.sql import functions as F

from basketry.operators import cf, joins


def test_rows_of_a_heavy_key_stay_in_many_tasks(spark):
    """A third of all rows has one key; some keys have no facts and some facts no rows."""
    rows = spark.range(9000, numPartitions=12).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 900 + 1).alias("key"), "id")
    facts = spark.range(0, 2000, 2).select(F.col("id").alias("key"), (F.col("id") * 7).alias("fact"))
    heavy = joins.heavy_keys(rows, "key", most=3)
    assert 0 in heavy and len(heavy) == 3
    joined = joins.join_facts(rows, facts, "key", heavy)
    want = rows.join(facts, "key")
    assert joined.exceptAll(want).count() == want.exceptAll(joined).count() == 0
    tasks = joined.where("key = 0").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) == 12 and max(r["count"] for r in tasks) <= 300
    assert joins.join_facts(rows, facts, "key", []).count() == want.count()
    assert joins.heavy_keys(rows.where("id < 0"), "key") == []


def test_a_side_is_broadcast_up_to_its_rows_and_bytes(spark):
    def hinted(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()

    table = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert hinted(joins.broadcast_if_small(table))
    assert not hinted(joins.broadcast_if_small(table, max_rows=9))
    assert not hinted(joins.broadcast_if_small(table, max_bytes=9000))
    assert hinted(joins.broadcast_if_small(table.limit(0)))


def test_duplicates_of_pairs_go_before_the_shuffle(spark, capsys):
    lines = spark.createDataFrame([("a", "p", "2014-01-01"), ("a", "q", "2014-01-01"), ("b", "p", "2016-01-01")], "customer_id string, product_id string, d string")
    items = spark.createDataFrame([("p", "brand", "x"), ("q", "brand", "x"), ("q", "type", "y")], "product_id string, grouping string, item string")
    pairs = cf.customer_item_pairs(cf.purchase_attrs(lines.withColumn("order_date", F.to_date("d")), items, "2015-01-01"))
    pairs.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(grouping") < plan.index("HashAggregate(keys=[grouping")  # printed from the top down
    assert sorted(map(tuple, pairs.collect())) == [("brand", "a", "x"), ("type", "a", "y")]
