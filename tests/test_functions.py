"""Column rules on hand-picked inputs: item ids, identifiers, numbers, time keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prefpairs.functions import ids, text, timekeys
from prefpairs.functions.ids import item_from_url
from prefpairs.operators.topk import sample_per_group, top_k_per_group


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("url,expected", [
    ("https://example.com/a/180400000000001.html", "180400000000001"),
    ("https://example.com/ab180400000000001.html?q=1", "b180400000000001"),
    ("//1804000000000017html", "180400000000001"),
    ("180400000000001.html", None),
    ("https://example.com/a/18040000000000.html", None),
    ("", None), (None, None), ("x", None),
])
def test_item_from_url(spark, url, expected):
    assert one(spark, ids.item_from_url, url) == expected


@pytest.mark.parametrize("uid,ok", [
    ("u1", True), ("u1 ", True), (" null", True), ("", False), ("null", False), ("NuLl", False), (None, False),
])
def test_valid_uid(spark, uid, ok):
    assert bool(one(spark, ids.is_valid_uid, uid)) == ok


@pytest.mark.parametrize("value,expected", [
    ("12", True), ("-3", True), ("+", True), ("", True), ("1.5", False), ("12\n", False),
])
def test_integer_text(spark, value, expected):
    assert one(spark, ids.is_integer_text, value) is expected


@pytest.mark.parametrize("value,expected", [
    ("ch180425", "ch"), ("ch180231", "ch"), ("ch+10425", "ch"), ("ch-00425", "ch"),
    ("ch180425180426", "ch"), ("180425", "180425"), ("ch181325", "ch181325"), ("ch-10425", "ch-10425"),
    ("180425180426", "180425"), ("ch" + "180425" * 6, "ch180425"), ("a\\b'c", "abc"), (None, None),
])
def test_clean_qid(spark, value, expected):
    assert one(spark, ids.clean_qid, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("a-B_1", True), ("", True), ("a|b", True), ("a b", False), ("a.b", False),
])
def test_token(spark, value, expected):
    assert one(spark, ids.is_token, value) is expected


@pytest.mark.parametrize("value,expected", [
    ("20180409111111", dt.datetime(2018, 4, 9, 11, 11, 11)),
    ("20180409111111999", dt.datetime(2018, 4, 9, 11, 11, 11)),
    ("20181399111111", None), ("2018", None), ("20180231000000", None), (None, None),
])
def test_compact_time_is_strict(spark, value, expected):
    assert one(spark, timekeys.compact_time, value) == expected


@pytest.mark.parametrize("value,expected", [
    (" 7 ", 7), ("+5", 5), ("-3", -3), ("1.5", None), ("", None), ("9223372036854775808", None), ("1e3", None),
    ("\t12\r", 12),
])
def test_parse_long(spark, value, expected):
    assert one(spark, text.parse_long, value) == expected


@pytest.mark.parametrize("line,count", [
    ("a\tb", 2), ("a\tb\t\t", 2), ("\tb", 2), ("a\t", 1), ("a\tb\tc", 3), ("", 0), ("\t\t", 0),
])
def test_field_count_drops_trailing_empty_fields(spark, line, count):
    assert one(spark, lambda c: text.field_count(c, "\t"), line) == count


def test_day_keys_in_utc(spark):
    row = spark.createDataFrame([(1709251199,)], "t bigint").select(
        timekeys.day_text(F.col("t")).alias("d"), timekeys.hour_of_day(F.col("t")).alias("h"),
        timekeys.floor_to(F.col("t"), 600).alias("b")).collect()[0]
    assert (row["d"], row["h"], row["b"]) == ("20240229", 23, 1709250600)


def test_table_level_identifier_and_time_keys(spark):
    from prefpairs.operators.enrich import add_time_keys, clean_identifiers

    df = spark.createDataFrame([("qd100180425", "20240301001959"), (None, "20240231000000")], "qid string, t string")
    ids_row = clean_identifiers(df, "qid", pattern=r"([0-9]+)").collect()
    assert (ids_row[0]["qid_clean"], ids_row[0]["qid_token"], ids_row[0]["qid_match"]) == ("qd100", True, "100180425")
    assert ids_row[1]["qid_clean"] is None
    keys = add_time_keys(df, "t").collect()
    assert (keys[0]["event_day"], keys[0]["prev_day"], keys[0]["lookback_day"], keys[0]["ten_min_text"]) == (
        "20240301", "20240229", "20240223", "2024-03-01 00:10:00")
    assert keys[1]["event_time"] is None and keys[1]["event_day"] is None


@pytest.mark.parametrize("value,expected", [
    ("2018-04-09 11:11:11", dt.datetime(2018, 4, 9, 11, 11, 11)),
    ("2018-02-31 00:00:00", None), ("2018-4-9 1:1:1", None), ("2018-04-09 11:11:11xyz", None), (None, None),
])
def test_strict_timestamp_text(spark, value, expected):
    assert one(spark, timekeys.strict_timestamp, value) == expected


def test_timestamp_text_round_trip(spark):
    row = spark.createDataFrame([("2024-02-29 23:05:09",)], "s string").select(
        timekeys.timestamp_text(timekeys.strict_timestamp(F.col("s"))).alias("t")).collect()[0]
    assert row["t"] == "2024-02-29 23:05:09"


def test_second_60_is_no_time(spark):
    rows = spark.createDataFrame([("20240301001960",), ("20240301235960",), ("20240301235959",)], "t string")
    found = [r[0] for r in rows.select(F.unix_seconds(timekeys.compact_time(F.col("t")))).collect()]
    assert found == [None, None, 1709337599]


def test_any_character_may_stand_before_html(spark):
    row = spark.createDataFrame([("x/a123456789012345\nhtml",)], "url string").select(item_from_url(F.col("url"))).first()
    assert row[0] == "a123456789012345"


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 3).alias("g"), F.floor(F.col("id") / 9).alias("v"))
    one, two = (sorted(map(tuple, sample_per_group(rows.repartition(n), ["g"], 50, 7).collect())) for n in (3, 11))
    assert one == two and len(one) == 150


@pytest.mark.parametrize("k, shuffles", [(5, 1), (1200, 2)])
def test_heavy_groups_are_cut_before_they_are_ranked(spark, k, shuffles):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), "id")
    top = top_k_per_group(rows.union(rows.where("id < 10")), ["g"], [F.desc("id")], k, spread=["id"])
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "Partial" in plan or k > 1000
    want = {(g, i, place) for g in (None, 1, 2)
            for place, i in enumerate([i for i in range(3999, -1, -1) if (i % 3 or None) == g][:k], 1)}
    assert set(map(tuple, top.collect())) == want and top.count() == len(want)
