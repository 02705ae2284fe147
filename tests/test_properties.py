"""Random small logs, built by the test, against the reference SQL.

Small value domains make ties, equal times, repeated rows, repeated slots,
empty and NULL values, and web/app lists sharing a key common.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from prefpairs.plans import logs, stored_pairs
from tests.oracle import assert_same_bag

DAYS = ["20240305", "20240306"]
USERS = ["u1", "u2", "", "NULL", None]
ITEMS = [str(180400000000000 + n) for n in range(4)] + ["", None]
CHANNELS = ["news", "", None, "null"]


def url_of(item):
    return None if item is None else f"https://example.com/a/{item}.html"


show = st.tuples(st.integers(95, 105), st.sampled_from(USERS), st.sampled_from(ITEMS), st.integers(1, 2),
                 st.integers(0, 10), st.sampled_from(DAYS))
feed_show = st.tuples(st.integers(95, 105), st.sampled_from(USERS), st.sampled_from(CHANNELS), st.integers(-2, 2),
                      st.sampled_from(ITEMS), st.integers(1, 2), st.integers(0, 10), st.sampled_from(DAYS))
click = st.tuples(st.integers(95, 110), st.sampled_from(USERS),
                  st.sampled_from(["https://example.com/x", "http", "news", "", None, "null", "HTTP://x"]),
                  st.sampled_from(ITEMS), st.sampled_from(DAYS))


def write_tables(folder, clicks, detail, web, app, blacklist):
    def save(name, rows, cols, types):
        df = pd.DataFrame(rows, columns=cols)
        for c, t in types.items():
            df[c] = df[c].astype(t)
        df.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)

    ints = {"group_id": "Int32", "slot": "Int32"}
    save("click_log", [(t, u, r, url_of(i), d) for t, u, r, i, d in clicks],
         ["click_ts", "uid", "referrer", "url", "dt"], {"click_ts": "int64", "uid": "string", "referrer": "string",
                                                        "url": "string", "dt": "string"})
    save("detail_show_log", [(t, i, u, g, s, d) for t, u, i, g, s, d in detail],
         ["show_ts", "item", "uid", "group_id", "slot", "dt"],
         {"show_ts": "int64", "item": "string", "uid": "string", "dt": "string", **ints})
    feed_cols = ["show_ts", "uid", "channel", "page", "item", "group_id", "slot", "dt"]
    feed_types = {"show_ts": "int64", "uid": "string", "channel": "string", "page": "Int32", "item": "string",
                  "dt": "string", **ints}
    save("web_show_log", web, feed_cols, feed_types)
    save("app_show_log", app, feed_cols, feed_types)
    save("blacklist_lines", [(f"spam\t{u}",) for u in blacklist], ["line"], {"line": "string"})


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(clicks=st.lists(click, max_size=12), detail=st.lists(show, max_size=25),
       web=st.lists(feed_show, max_size=20), app=st.lists(feed_show, max_size=20),
       blacklist=st.lists(st.sampled_from(["u2", "x"]), max_size=2))
def test_random_logs_match_reference_sql(spark, clicks, detail, web, app, blacklist):
    folder = tempfile.mkdtemp(prefix="prefpairs-prop-")
    write_tables(folder, clicks, detail, web, app, blacklist)
    assert_same_bag(logs.exclude_blacklisted_pairs(spark, folder), folder, logs.EXCLUDE_BLACKLISTED_PAIRS_SQL)
    assert_same_bag(logs.attribute_feed_clicks(spark, folder), folder, logs.ATTRIBUTE_FEED_CLICKS_SQL)


pair_line = st.tuples(
    st.sampled_from(["u1", "u2"]), st.sampled_from(["a10", "b20", "c30", "ab", ""]),
    st.sampled_from(["a10", "b20", "c30", "ab", "", "null"]), st.sampled_from(["5", "6", "7", " 7", "x"]),
    st.sampled_from(["", "\x01", "\x01x"]), st.sampled_from(["20240306", "20240307"]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(pair_line, max_size=30))
def test_random_pair_lines_match_reference_sql(spark, lines):
    folder = tempfile.mkdtemp(prefix="prefpairs-prop-")
    rows = [(d, "\x01".join([u, p, n, t]) + tail) for u, p, n, t, tail, d in lines]
    pd.DataFrame(rows, columns=["dt", "line"]).astype("string").to_parquet(
        os.path.join(folder, "pair_lines.parquet"), index=False)
    assert_same_bag(stored_pairs.pair_stage_counts(spark, folder), folder, stored_pairs.PAIR_STAGE_COUNTS_SQL)
    assert_same_bag(stored_pairs.clean_pairs_day(spark, folder), folder, stored_pairs.CLEAN_PAIRS_DAY_SQL)


visit = st.tuples(
    st.sampled_from(["20240305235959", "20240306000001", "20240306001959", "20240306002000", "20240231120000",
                     "2024030612", "", None, "20240306120000999"]),
    st.sampled_from(["u1", "u2", "", None]), st.sampled_from(["10.0.0.1", "10.0.0.2", "", None]),
    st.sampled_from(["qd1", "qd1180425", "qd1'", "", None, "180425180426"]),
    st.sampled_from(["android", "IOS", "", None]), st.sampled_from(["web", "app"]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(visit, max_size=30))
def test_random_visits_match_reference_sql(spark, rows):
    from prefpairs.plans import traffic

    folder = tempfile.mkdtemp(prefix="prefpairs-prop-")
    frame = pd.DataFrame([(t, u, i, q, a, s, pd.Timestamp("2024-03-06 12:00:00"), "20240306")
                          for t, u, i, q, a, s in rows],
                         columns=["log_time", "uid", "ip", "qid", "app_type", "site", "recv_ts", "dt"])
    for c in ["log_time", "uid", "ip", "qid", "app_type", "site", "dt"]:
        frame[c] = frame[c].astype("string")
    frame["recv_ts"] = frame["recv_ts"].astype("datetime64[us]")
    frame.to_parquet(os.path.join(folder, "visit_log.parquet"), index=False)
    assert_same_bag(traffic.traffic_rollup_web(spark, folder), folder, traffic.TRAFFIC_ROLLUP_WEB_SQL)
    assert_same_bag(traffic.traffic_rollup_app(spark, folder), folder, traffic.TRAFFIC_ROLLUP_APP_SQL)
    assert_same_bag(traffic.qid_daily_totals(spark, folder), folder, traffic.QID_DAILY_TOTALS_SQL)
