"""Integer-coded pairs: all days at once, day by day, and again."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from prefpairs.operators.ordered import numbered
from prefpairs.plans import training_set
from tests.conftest import data_root
from tests.oracle import assert_same_bag


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_days_match_reference_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same_bag(training_set.encode_training_pairs(spark, root), root, training_set.ENCODE_TRAINING_PAIRS_SQL)


def test_later_days_change_no_number(spark, sf_small, scratch_dir):
    want = bag(training_set.encode_training_pairs(spark, sf_small))
    days = sorted({row[0] for row in want})
    earlier, later = days[:4], days[4:]
    for part in (earlier, later, earlier):  # the earlier days run again at the end
        training_set.encode_training_pairs(spark, sf_small, part, scratch_dir)
    stored = spark.read.schema("dt string, user_no long, pos_no long, neg_no long, show_ts long").parquet(f"{scratch_dir}/pairs")
    assert bag(stored.select("dt", "user_no", "pos_no", "neg_no", "show_ts")) == want


def test_numbers_have_no_gaps_across_parts(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = numbered(spark.range(0, 3000, 3), ["id"], "no", 5).collect()
    finally:
        spark.conf.set(key, before)
    assert {r.no: r.id for r in rows} == {i + 5: 3 * i for i in range(1000)}
