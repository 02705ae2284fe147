"""Reports without a fixed SQL form, checked against brute force in Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from prefpairs.operators.graph import component_sizes, connected_components
from prefpairs.plans import logs, reports, tables, traffic


def test_user_components_match_union_find(spark, sf_mid):
    got = {r["uid"]: (r["component"], r["size"]) for r in tables.user_ip_components(spark, sf_mid).collect()}
    visits = spark.read.parquet(os.path.join(sf_mid, "visit_log.parquet")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users = set()
    for v in visits:
        uid, ip = v["uid"], v["ip"]
        if uid is None or uid == "" or uid.lower() == "null" or ip in (None, "", "-"):
            continue
        users.add(uid)
        a, b = find(("u", uid)), find(("i", ip))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for uid in users:
        members[find(("u", uid))].append(uid)
    want = {}
    for group in members.values():
        least = min(group, key=lambda s: s.encode())
        for uid in group:
            want[uid] = (least, len(group))
    assert got == want


def test_components_on_a_long_chain(spark):
    # A made-up chain u0 - a0 - u1 - a1 - ... needs many propagation rounds.
    edges = [(f"u{i:02d}", f"a{i:02d}") for i in range(30)] + [(f"u{i + 1:02d}", f"a{i:02d}") for i in range(30)]
    df = spark.createDataFrame(edges, "uid string, ip string")
    rows = component_sizes(connected_components(df)).collect()
    assert {r["component"] for r in rows} == {"u00"} and {r["size"] for r in rows} == {31}


def test_sample_keeps_min_n_50_per_user_day(spark, sf_mid):
    pairs = logs.exclude_blacklisted_pairs(spark, sf_mid)
    full = Counter(tuple(r) for r in pairs.select("dt", "uid", "pos_item", "neg_item", "show_ts").collect())
    sample = Counter(tuple(r) for r in reports.sample_pairs_per_user(spark, sf_mid).collect())
    assert not sample - full
    per_group, sampled = Counter(), Counter()
    for k, v in full.items():
        per_group[k[:2]] += v
    for k, v in sample.items():
        sampled[k[:2]] += v
    assert {g: min(n, 50) for g, n in per_group.items()} == dict(sampled)
    assert max(per_group.values()) > 50


def _within(est, exact):
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


def test_approximate_distinct_counts_are_within_bounds(spark, sf_mid):
    exact = {(r["dt"], r["site"], r["qid"]): r for r in traffic.qid_daily_totals(spark, sf_mid).collect()}
    approx = {(r["dt"], r["site"], r["qid"]): r for r in traffic.approx_qid_daily_uv(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert r["pv"] == exact[k]["pv"]
        assert _within(r["uv"], exact[k]["uv"]) and _within(r["ip"], exact[k]["ip"])


def test_item_reach_is_within_bounds(spark, sf_mid):
    l = logs.load_logs(spark, sf_mid)
    shows = l.detail_shows.select("dt", "item", "uid").unionByName(l.feed_shows().select("dt", "item", "uid"))
    exact = {(r["dt"], r["item"]): (r["n"], r["u"]) for r in shows.where(F.col("item").isNotNull())
             .groupBy("dt", "item").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("uid").alias("u")).collect()}
    got = {(r["dt"], r["item"]): (r["impressions"], r["users"]) for r in reports.approx_item_reach(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k][0] == exact[k][0] and _within(got[k][1], exact[k][1]) for k in got)


def test_delay_quantiles_are_within_one_percent_of_rank(spark, sf_mid):
    detail, feed = logs.attributions(logs.load_logs(spark, sf_mid), with_click_time=True)
    for kind, df in (("detail", detail), ("feed", feed)):
        delays = sorted(r["d"] for r in df.select((F.col("last_click_ts") - F.col("show_ts")).alias("d")).collect())
        row = [r for r in reports.click_delay_quantiles(spark, sf_mid).collect() if r["kind"] == kind][0]
        n = len(delays)
        assert row["n_keys"] == n and min(delays) > 0
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            lo, hi = delays[max(0, rank - 1 - math.ceil(0.01 * n))], delays[min(n - 1, rank - 1 + math.ceil(0.01 * n))]
            assert lo <= row[col] <= hi


def test_merge_blacklist_is_the_same_for_any_split_and_rerun(spark, sf_mid, scratch_dir):
    one = {tuple(r) for r in tables.merge_blacklist(spark, sf_mid).collect()}
    three = {tuple(r) for r in tables.merge_blacklist(spark, sf_mid, batches=3).collect()}
    assert one == three
    table = os.path.join(scratch_dir, "bl")
    tables.merge_blacklist(spark, sf_mid, table_root=table)
    again = {tuple(r) for r in tables.merge_blacklist(spark, sf_mid, table_root=table).collect()}
    assert again == one


def test_blacklists_of_two_days_add_up(spark, scratch_dir):
    # Made-up lines of two days; one user is on both lists.
    days = {"monday": ["spam\tu1", "spam\tu2"], "tuesday": ["bot\tu2", "bot\tu3", "bot\tu3"]}
    table = f"{scratch_dir}/table"
    for day, lines in days.items():
        spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{scratch_dir}/{day}/blacklist_lines.parquet")
    for day, batches in (("monday", 1), ("tuesday", 2), ("monday", 3), ("tuesday", 1)):
        merged = tables.merge_blacklist(spark, f"{scratch_dir}/{day}", table, batches)
    assert {tuple(r) for r in merged.collect()} == {("u1", 1), ("u2", 2), ("u3", 2)}


def test_upsert_rerun_leaves_table_unchanged(spark, sf_mid, scratch_dir):
    table = os.path.join(scratch_dir, "traffic")
    first = Counter(tuple(r) for r in traffic.upsert_qid_traffic(spark, sf_mid, table_root=table).collect())
    again = Counter(tuple(r) for r in
                    traffic.upsert_qid_traffic(spark, sf_mid, table_root=table, days=["20240306"]).collect())
    assert first == again
    assert first == Counter(tuple(r) for r in traffic.traffic_rollup_web(spark, sf_mid).collect())


def test_upsert_clears_a_day_without_visits_and_keeps_others(spark, sf_small, scratch_dir):
    table = f"{scratch_dir}/traffic"
    first = traffic.upsert_qid_traffic(spark, sf_small, table_root=table).collect()
    visits = traffic.visits(spark, sf_small).where("log_time not like '20240306%'")
    visits.write.parquet(f"{scratch_dir}/later/visit_log.parquet")
    after = traffic.upsert_qid_traffic(spark, f"{scratch_dir}/later", table_root=table, days=["20240306"]).collect()
    assert Counter(after) == Counter(r for r in first if r["dt"] != 20240306)
    assert len(after) < len(first)


def test_sketch_counts_empty_strings_and_skips_nulls(spark):
    from prefpairs.functions.sketches import approx_distinct

    # Made-up values: an empty string, a NULL and two repeated ids.
    df = spark.createDataFrame([("g", ""), ("g", None), ("g", "a"), ("g", "a"), ("g", "b")], "k string, v string")
    assert df.groupBy("k").agg(approx_distinct("v").alias("n")).collect()[0]["n"] == 3


def test_top_k_is_exact_when_one_group_dominates(spark):
    from prefpairs.operators.topk import top_k_per_group

    # Made-up counts: one day holds almost every row, with many ties.
    rows = [("d1", f"i{n:04d}", n % 7) for n in range(3000)] + [("d2", "i0001", 1), ("d2", "i0002", 1)]
    df = spark.createDataFrame(rows, "dt string, item string, clicks bigint")
    got = [(r["dt"], r["place"], r["item"]) for r in
           top_k_per_group(df, ["dt"], [F.col("clicks").desc(), F.col("item").asc()], 20, spread=["item"],
                           buckets=16).collect()]
    want = []
    for day in ("d1", "d2"):
        ranked = sorted((r for r in rows if r[0] == day), key=lambda r: (-r[2], r[1]))[:20]
        want += [(day, place, r[1]) for place, r in enumerate(ranked, start=1)]
    assert sorted(got) == sorted(want)
