"""Readers and sinks of the text formats, on small files written by the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from prefpairs.sources import loglines, pairfiles
from prefpairs.sources.layouts import CLICK, DETAIL, LAYOUTS, WEB

PAIRS_SCHEMA = "uid string, pos_item string, neg_item string, show_ts bigint"


def lines_df(spark, lines, dt="20240306"):
    return spark.createDataFrame([(dt, line) for line in lines], "dt string, line string")


def test_blacklist_keeps_only_two_field_lines(spark):
    df = spark.createDataFrame([(x,) for x in ["a\tb", "a\tb\t\t", "\tb", "a\t", "a\tb\tc", "r\tu1 "]], "line string")
    assert Counter(r["uid"] for r in loglines.parse_blacklist(df).collect()) == Counter(["b", "b", "b", "u1 "])


def test_malformed_lines_fail_or_drop(spark):
    good = "100\t-\t-\t180400000000001\t-\tu1\t-\t-\t1\t8"
    short = "100\t-\tu1"
    bad = "x\t-\t-\t180400000000001\t-\tu1\t-\t-\t1\t8"
    df = lines_df(spark, [good, short, bad, ' 100\t-\t-\t"q\t-\tu1\t-\t-\t1\t8\r'])
    dropped = loglines.parse_lines(df, DETAIL, "drop").collect()
    assert [(r["show_ts"], r["item"], r["slot"]) for r in dropped] == [(100, "180400000000001", 8), (100, '"q', 8)]
    with pytest.raises(PySparkException):
        loglines.parse_lines(df, DETAIL, "fail").collect()
    reasons = df.select(loglines.malformed_reason(DETAIL, F.col("line")).alias("r")).collect()
    assert [r["r"] for r in reasons] == [None, "short", "bad_number", None]


def test_text_fields_stay_as_written(spark):
    df = lines_df(spark, ["100\t\tu1\t\t\t7\t\t\t5\t3"])
    row = loglines.parse_lines(df, WEB, "drop").collect()[0]
    assert (row["uid"], row["channel"], row["item"], row["group_id"], row["slot"]) == ("u1", "", "", 5, 3)


def test_click_layout_needs_six_fields(spark):
    df = lines_df(spark, ["100\t-\tu1\t-\tnews\thttps://e.com/a/180400000000001.html", "100\t-\tu1\t-\tnews"])
    rows = loglines.parse_lines(df, CLICK, "drop").collect()
    assert [(r["uid"], r["referrer"]) for r in rows] == [("u1", "news")]


@pytest.mark.parametrize("line,expected", [
    ("u\x01a\x01abc\x01100", ("u", "a", "abc", 100)),
    ("u\x01a\x01abc\x01100\x01", ("u", "a", "abc", 100)),
    ("u\x01a\x01abc", ("u\x01a\x01abc", None, None, None)),
    ("u\x01a\x01abc\x01100\x01x", ("u\x01a\x01abc\x01100\x01x", None, None, None)),
    ("u\x01a\x01abc\x01abc", ("u", "a", "abc", None)),
])
def test_pair_lines(spark, line, expected):
    row = pairfiles.parse_pair_lines(lines_df(spark, [line])).collect()[0]
    assert (row["uid"], row["pos_item"], row["neg_item"], row["show_ts"]) == expected


def test_write_day_replaces_only_that_day(spark, scratch_dir):
    root = os.path.join(scratch_dir, "pairs")
    a = spark.createDataFrame([("u", "x1", None, 5), ("u", "x1", "x2", 6)], PAIRS_SCHEMA)
    pairfiles.write_pairs_day(a, root, "20240301")
    pairfiles.write_pairs_day(a, root, "20240302")
    pairfiles.write_pairs_day(spark.createDataFrame([], PAIRS_SCHEMA), root, "20240302")
    day1 = pairfiles.read_pair_files(spark, root, ["20240301"]).collect()
    day2 = pairfiles.read_pair_files(spark, root, ["20240302"]).collect()
    assert sorted(r["line"] for r in day1) == ["u\x01x1\x01null\x015", "u\x01x1\x01x2\x016"]
    assert day2 == []


def test_append_adds_beside_existing_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "pairs")
    a = spark.createDataFrame([("u", "x1", "x2", 6)], PAIRS_SCHEMA)
    pairfiles.append_pairs_day(a, root, "20240301")
    pairfiles.append_pairs_day(a, root, "20240301")
    back = pairfiles.as_stored(pairfiles.read_pair_files(spark, root, ["20240301"])).collect()
    assert [tuple(r) for r in back] == [("u", "x1", "x2", 6)] * 2


def test_day_ranges_are_calendar_days():
    assert pairfiles.days_between("20240228", "20240301") == ["20240228", "20240229", "20240301"]
    days = pairfiles.lookback_days("20240307")
    assert days[0] == "20240229" and days[-1] == "20240307" and len(days) == 8 and len(set(days)) == 8
    with pytest.raises(ValueError):
        pairfiles.days_between("20240302", "20240301")


def test_text_day_readers(spark, scratch_dir):
    root = os.path.join(scratch_dir, "detail")
    day_dir = os.path.join(root, "dt=20240306")
    os.makedirs(day_dir)
    with open(os.path.join(day_dir, "part-0.txt"), "w") as fh:
        fh.write("100\t-\t-\t180400000000001\t-\tu1\t-\t-\t1\t8\n100\t-\tu1\n")
    rows = loglines.read_log_text(spark, root, "20240306", DETAIL, "drop").collect()
    assert [(r["uid"], r["slot"], r["dt"]) for r in rows] == [("u1", 8, "20240306")]
    with pytest.raises(PySparkException):
        loglines.read_log_text(spark, root, "20240306", DETAIL, "fail").collect()
    bl = os.path.join(scratch_dir, "blacklist.txt")
    with open(bl, "w") as fh:
        fh.write("spam\tu1\nbad\n")
    assert [r["uid"] for r in loglines.read_blacklist_text(spark, bl).collect()] == ["u1"]


def test_a_log_without_the_day_has_no_rows(spark, scratch_dir):
    assert loglines.read_log_text(spark, scratch_dir, "20240306", DETAIL, "fail").count() == 0


def test_one_pass_parses_every_log_like_its_own_reader(spark):
    # Made-up lines: short ones, bad numbers, empty fields at the end and an unknown source.
    lines = ["", "7", "\t".join("1 b u3 c 5 6 7 i8 9 10 11".split()), "\t".join("1 b u3 i 5 6 7 8 9 10".split()),
             "1\tb\tu\td\tref\turl\t\t", "x\tb\tu\td\tref\turl", "\t".join("1 2 3 4 5 6 7 8 x 10 11 12".split())]
    raw = spark.createDataFrame([(s, "20240306", line) for s in (*LAYOUTS, "other") for line in lines],
                                "source string, dt string, line string")
    together = loglines.parse_all_sources(raw)
    for source, layout in LAYOUTS.items():
        alone = loglines.parse_lines(loglines.raw_lines_of(raw, source), layout)
        got = together.where(F.col("source") == source).select(*alone.columns)
        assert got.dtypes == alone.dtypes
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, alone.collect())) != Counter()
    assert together.where("source = 'other'").count() == 0
