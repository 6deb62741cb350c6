"""Stream and incremental-merge jobs give the whole-table result for any batch
sizes and after stops and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.sources.raw import read_raw
from basketry.streaming import incremental, web_activity


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_web_stream_restarts_and_batches(spark, small):
    hits = read_raw(spark, small, "web_hits")
    src = tempfile.mkdtemp(prefix="hits-src-")
    run = tempfile.mkdtemp(prefix="hits-run-")
    # Land the export as files in arrival order, the way an upstream loader would.
    days = hits.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()
    cut = len(days) // 2
    first = [r.d for r in days[:cut]]
    landing = os.path.join(src, "landing")
    part_a = hits.where(F.to_date("received_at").isin(first))
    part_b = hits.where(~F.to_date("received_at").isin(first))
    part_a.coalesce(1).write.parquet(os.path.join(landing, "web_hits_a.parquet"))
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    web_activity.stream_web_hits(spark, landing + "/*", out, ckpt, file_glob="*.parquet", files_per_batch=1)
    part_b.coalesce(1).write.parquet(os.path.join(landing, "web_hits_b.parquet"))
    web_activity.stream_web_hits(spark, landing + "/*", out, ckpt, file_glob="*.parquet", files_per_batch=1)
    web_activity.stream_web_hits(spark, landing + "/*", out, ckpt, file_glob="*.parquet", files_per_batch=1)
    got = web_activity.web_activity_result(spark, out)
    late = F.col("received_at") > F.col("hit_time") + F.expr("INTERVAL 48 HOURS")
    want = web_activity.daily_activity(hits.distinct().where(~late))
    assert _sorted(got) == _sorted(want)
    quarantined = web_activity.landed_hits(spark, out, late=True)
    assert quarantined.count() == hits.distinct().where(late).count()


def test_incremental_equals_full_rebuild(spark, small):
    raw = read_raw(spark, small, "txn_lines")
    full = cleaning.clean_transactions(raw)
    store = tempfile.mkdtemp(prefix="store-")
    incremental.catch_up(spark, raw, store, step_days=120)
    assert _sorted(incremental.read_store(spark, store)) == _sorted(full)


def test_incremental_restart_after_stop(spark, small):
    raw = read_raw(spark, small, "txn_lines")
    full = cleaning.clean_transactions(raw)
    store = tempfile.mkdtemp(prefix="store-")
    lo = raw.agg(F.min("loaded_at")).first()[0]
    incremental.run_increment(spark, raw, store, lo + dt.timedelta(days=300))
    before = incremental.committed(spark, store)
    # A run that wrote its lines but stopped before its commit.
    later = raw.where((F.col("loaded_at") > before[1]) & (F.col("loaded_at") <= before[1] + dt.timedelta(days=200)))
    incremental.write_increment(spark, later, later.count(), store, before[2])
    assert incremental.committed(spark, store) == before
    incremental.catch_up(spark, raw, store, step_days=200)
    assert _sorted(incremental.read_store(spark, store)) == _sorted(full)


def test_a_small_increment_writes_no_more_than_it_reads(spark, small):
    raw = read_raw(spark, small, "txn_lines")
    store = tempfile.mkdtemp(prefix="store-")
    last = raw.agg(F.max("loaded_at")).first()[0]
    incremental.run_increment(spark, raw.where(F.col("loaded_at") < last), store)
    _, _, before = incremental.committed(spark, store)
    read = incremental.run_increment(spark, raw, store)
    number, mark, after = incremental.committed(spark, store)
    assert (number, mark) == (2, last)
    assert after[:-1] == before and after[-1][1] == read
    assert spark.read.parquet(f"{store}/lines/version={after[-1][0]}").count() <= read
    assert _sorted(incremental.read_store(spark, store)) == _sorted(cleaning.clean_transactions(raw))


def test_many_equal_increments_leave_few_versions(spark, small):
    raw = read_raw(spark, small, "txn_lines")
    store = tempfile.mkdtemp(prefix="store-")
    days = [r.d for r in raw.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").limit(6).collect()]
    for day in days:
        incremental.run_increment(spark, raw, store, dt.datetime.combine(day, dt.time.max))
        rows = [n for _, n in incremental.committed(spark, store)[2]]
        assert all(older > incremental.FOLD * newer for older, newer in zip(rows, rows[1:]))
    part = raw.where(F.to_date("loaded_at") <= days[-1])
    assert _sorted(incremental.read_store(spark, store)) == _sorted(cleaning.clean_transactions(part))


def test_folder_of_part_files_is_read_whole(spark, small, tmp_path):
    hits = spark.read.parquet(f"{small}/web_hits.parquet")
    hits.repartition(3).write.parquet(str(tmp_path / "in" / "web_hits.parquet"))
    out = str(tmp_path / "out")
    web_activity.stream_web_hits(spark, str(tmp_path / "in"), out, str(tmp_path / "checkpoint"))
    rows = [web_activity.landed_hits(spark, out, late).count() for late in (False, True)]
    assert sum(rows) == hits.distinct().count()


def test_old_file_that_lands_last_loses_no_row(spark, small, tmp_path):
    hits = read_raw(spark, small, "web_hits")
    first, last = hits.agg(F.min("received_at"), F.max("received_at")).first()
    middle = first + (last - first) / 2
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for name, part in (("new", F.col("received_at") >= middle), ("old", F.col("received_at") < middle)):
        hits.where(part).coalesce(1).write.parquet(f"{source}/web_hits_{name}.parquet")
        web_activity.stream_web_hits(spark, source, out, checkpoint)
    rows = [web_activity.landed_hits(spark, out, late).count() for late in (False, True)]
    assert sum(rows) == hits.distinct().count()


def test_replay_of_half_written_batch(spark, small, tmp_path):
    hits = read_raw(spark, small, "web_hits")
    hits.coalesce(1).write.parquet(str(tmp_path / "in" / "web_hits.parquet"))
    out = str(tmp_path / "out")
    # What a stopped first batch leaves: some of its rows, and no finished checkpoint.
    hits.limit(10).withColumn("batch", F.lit(0)).withColumn("late", F.lit(False)).write.partitionBy("batch", "late").parquet(
        f"{out}/hits"
    )
    web_activity.stream_web_hits(spark, str(tmp_path / "in"), out, str(tmp_path / "checkpoint"))
    late = F.col("received_at") > F.col("hit_time") + F.expr("INTERVAL 48 HOURS")
    assert _sorted(web_activity.landed_hits(spark, out, late=False)) == _sorted(hits.distinct().where(~late))
