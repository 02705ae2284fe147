"""The pair builder and cleaner on hand-derived cases, one user per rule."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from prefpairs.operators import cleaning
from prefpairs.plans.logs import build_pairs
from tests.golden import CLEAN_PAIRS, RAW_PAIRS, golden_logs

PAIR = ["uid", "pos_item", "neg_item", "show_ts"]


def rows(df):
    return Counter(tuple(r) for r in df.select(*PAIR).collect())


def test_raw_pairs_follow_every_rule(spark):
    logs, blacklist = golden_logs(spark)
    got = rows(build_pairs(logs, blacklist))
    assert sum(got.values()) == 21
    assert got == RAW_PAIRS


def test_clean_pairs_drop_coclicks_and_shown_after_click(spark):
    logs, blacklist = golden_logs(spark)
    got = rows(cleaning.clean_pairs(build_pairs(logs, blacklist)))
    assert sum(got.values()) == 18
    assert got == CLEAN_PAIRS


def test_result_does_not_depend_on_partitioning(spark):
    logs, blacklist = golden_logs(spark)
    shuffled = type(logs)(*(df.repartition(7, F.rand(3)) for df in
                            (logs.clicks, logs.detail_shows, logs.web_shows, logs.app_shows)))
    assert rows(build_pairs(shuffled, blacklist)) == RAW_PAIRS


def test_standalone_coclick_drop_keeps_equal_items(spark):
    # A pair whose items are equal is never a co-click contradiction by itself.
    pairs = spark.createDataFrame([("u", "x1", "x1", 5), ("u", "x2", "x1", 5), ("u", "x1", "x2", 5)],
                                  "uid string, pos_item string, neg_item string, show_ts bigint")
    got = Counter(tuple(r) for r in cleaning.drop_coclicked(pairs).collect())
    assert got == Counter([("u", "x1", "x1", 5)])


def test_shown_after_click_keeps_equal_times(spark):
    pairs = spark.createDataFrame([("u", "x1", "x2", 5), ("u", "x2", "x3", 5), ("u", "x2", "x1", 6)],
                                  "uid string, pos_item string, neg_item string, show_ts bigint")
    got = Counter(tuple(r) for r in cleaning.drop_shown_after_click(pairs).collect())
    assert got == Counter([("u", "x1", "x2", 5), ("u", "x2", "x3", 5)])
