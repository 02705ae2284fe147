"""Streams that stop and start again, against batch figures stated on their own."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from prefpairs.plans import logs, tables
from prefpairs.sources.increments import Increments
from prefpairs.streaming import clicks, history, pairs, traffic, trending
from tests.oracle import duck_bag

TRAFFIC_SQL = """
SELECT CAST(strftime(t, '%Y%m%d') AS INT), CAST(epoch(t) AS BIGINT) // 600 * 600, app_type, count(*), count(DISTINCT uid), count(DISTINCT ip)
FROM (SELECT *, try_strptime(substr(log_time, 1, 14), '%Y%m%d%H%M%S') AS t FROM visit_log WHERE site = 'app')
WHERE t IS NOT NULL AND length(log_time) >= 14 AND epoch(recv_ts) < epoch(t) // 600 * 600 + 600 + 1800 GROUP BY 1, 2, 3
"""


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def arrive(df, folder, part):
    """Lets every third row arrive."""
    df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == part).write.mode("append").parquet(folder)


def test_traffic_stream_restarts_without_loss(spark, sf_small, scratch_dir):
    visits = spark.read.parquet(os.path.join(sf_small, "visit_log.parquet"))
    for part in range(3):
        arrive(visits, f"{scratch_dir}/in", part)
        result = traffic.traffic_rollup_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/progress",
                                               "app", ["app_type"])
    assert bag(result) == duck_bag(sf_small, TRAFFIC_SQL)


def test_a_clock_far_ahead_changes_no_other_bucket(spark, scratch_dir):
    # Made-up views; the clock of the first one is decades ahead.
    rows = [("20990301000500", "u"), ("20240301000100", "a"), ("20240301000200", "b")]
    for i, (time, uid) in enumerate(rows):
        views = spark.createDataFrame([(time, uid, "i", "q", None, "web", "20240301")],
                                      "log_time string, uid string, ip string, qid string, app_type string, site string, dt string")
        views.withColumn("recv_ts", F.timestamp_seconds(F.lit(1709251500 + i))).write.mode("append").parquet(f"{scratch_dir}/in")
        result = traffic.traffic_rollup_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/progress")
    assert {(r.dt, r.pv, r.uv) for r in result.collect()} == {(20990301, 1, 1), (20240301, 2, 2)}
    closed = traffic.traffic_result(spark, f"{scratch_dir}/sink", closed_before=1709252400)
    assert [r.dt for r in closed.collect()] == [20240301]


def test_click_counts_restart_without_loss(spark, sf_small, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_small, "click_log.parquet"))
    for part in range(3):
        arrive(log, f"{scratch_dir}/in", part)
        result = clicks.stream_click_counts(spark, f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/progress")
    split = logs.split_clicks_by_referrer(spark, sf_small)
    want = split.groupBy((F.floor(F.col("click_ts") / 600) * 600).alias("b"), "kind", "channel").agg(
        F.count(F.lit(1)), F.countDistinct("uid"))
    assert bag(result) == bag(want)


def test_detail_pairs_restart_without_loss(spark, sf_small, scratch_dir):
    names = ("click_log", "detail_show_log")
    for part in range(3):
        for name in names:
            arrive(spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")), f"{scratch_dir}/{name}", part)
        result = pairs.stream_detail_pairs(spark, *[f"{scratch_dir}/{name}" for name in names], f"{scratch_dir}/work")
    assert bag(result) == bag(logs.detail_pairs(spark, sf_small))


def test_blacklist_batches_with_equal_lines_both_count(spark, scratch_dir):
    table = f"{scratch_dir}/blacklist"
    lines = spark.createDataFrame([("spam\tu1",), ("spam\tu2",)], "line string")
    for batch in ("monday", "tuesday", "monday"):  # Monday's batch was stopped and runs again after Tuesday's
        tables.merge_blacklist_batch(lines, table, batch)
    assert bag(tables.read_blacklist_table(spark, table)) == {("u1", 2): 1, ("u2", 2): 1}


def test_trending_lists_are_corrected_by_late_clicks(spark, sf_mid, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_mid, "click_log.parquet"))
    for part in range(3):
        arrive(log, f"{scratch_dir}/in", part)
        result = trending.trending_items_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/work")
    assert bag(result) == duck_bag(sf_mid, trending.TRENDING_ITEMS_SQL)


def test_reading_history_survives_restarts_and_compaction(spark, sf_mid, scratch_dir):
    log = spark.read.parquet(os.path.join(sf_mid, "click_log.parquet"))
    for part in range(3):
        arrive(log.repartition(4), f"{scratch_dir}/in", part)
        history.start_user_history(spark, f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/progress", files_per_trigger=1,
                                   compact_after=5).awaitTermination()
    assert bag(history.history_table(spark, f"{scratch_dir}/table").read()) == duck_bag(sf_mid, history.USER_HISTORY_SQL)


def totals(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_a_stop_during_compaction_loses_nothing(spark, scratch_dir):
    class Stopped(Exception):
        pass

    def stop(rows):
        raise Stopped

    def batch(i):
        return spark.createDataFrame([(i % 3, 1)], "k int, n long")

    root = f"{scratch_dir}/table"
    for i in range(4):
        Increments(spark, root, "k int, n long", totals, compact_after=5).put(batch(i), i)
    try:
        Increments(spark, root, "k int, n long", totals, compact_after=5, arrange=stop).put(batch(4), 4)
    except Stopped:
        pass
    # Some files of a snapshot are there, but it is not complete.
    batch(0).write.parquet(f"{root}/_snapshots/upto=4")
    os.remove(f"{root}/_snapshots/upto=4/_SUCCESS")
    table = Increments(spark, root, "k int, n long", totals, compact_after=5)
    assert bag(table.read()) == {(0, 2): 1, (1, 2): 1, (2, 1): 1}
    table.put(batch(4), 4)  # the stopped batch runs again
    for i in range(5, 17):
        table.put(batch(i), i)
    assert bag(table.read()) == {(0, 6): 1, (1, 6): 1, (2, 5): 1}
    assert len({os.path.dirname(f) for f in table._stored()[0].inputFiles()}) <= 5
