"""Reports on reading behaviour, on rows made up for the tests, against plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from prefpairs.operators import examination, ordered
from prefpairs.plans import behaviour

CLICKS = "click_ts long, uid string, referrer string, url string, dt string"


@pytest.fixture()
def many_parts(spark):
    """Keeps small parts apart, so that groups cross from one to the next."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def made_up_clicks(spark, folder, seed):
    """One user has half of all clicks."""
    rng = random.Random(seed)
    rows = []
    for _ in range(600):
        uid = rng.choice(["heavy", f"u{rng.randrange(20)}"])
        item = 100000000000000 + rng.randrange(9)
        rows.append((rng.choice([0, 86400]) + int(rng.expovariate(1 / 9000)), uid, "", f"http://x/{item}.html", "d"))
    spark.createDataFrame(rows + rows[:50], CLICKS).write.parquet(f"{folder}/click_log.parquet")
    of_user = defaultdict(set)
    for ts, uid, _, url, _ in rows:
        of_user[uid].add((ts, url[9:24]))
    return {uid: sorted(clicks) for uid, clicks in of_user.items()}


def test_users_that_cross_parts(spark, many_parts):
    rows = [("a" if i < 300 else f"b{i % 3}", i) for i in range(400)]
    placed = ordered.with_previous(spark.createDataFrame(rows, "g string, o long"), ["g"], ["o"])
    assert placed.select("part").distinct().count() > 4
    marked = ordered.with_last_mark(placed, ["g"], ["o"], F.expr("IF(o IN (0, 7, 301), o, NULL)"), "mark")
    got = {(r.g, r.o): (r.previous and r.previous.o, r.mark) for r in marked.collect()}
    want, last = {}, {}
    for g, o in sorted(rows):
        before, mark = last.get(g, (None, None))
        mark = o if o in (0, 7, 301) else mark
        want[g, o], last[g] = (before, mark), (o, mark)
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_next_clicks_of_a_heavy_user(spark, scratch_dir, many_parts, seed):
    steps = Counter()
    for clicks in made_up_clicks(spark, scratch_dir, seed).values():
        steps.update((a, b) for (_, a), (_, b) in zip(clicks, clicks[1:]) if a != b)
    want = set()
    for item in {a for a, _ in steps}:
        following = sorted(((-n, b) for (a, b), n in steps.items() if a == item))
        want |= {(item, place, b, -n, -n / -sum(m for m, _ in following)) for place, (n, b) in enumerate(following[:5], 1)}
    want = {(*row[:4], abs(row[4])) for row in want}
    assert {tuple(r) for r in behaviour.next_click_items(spark, scratch_dir, k=5).collect()} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_of_a_heavy_user(spark, scratch_dir, many_parts, seed):
    want = set()
    for uid, clicks in made_up_clicks(spark, scratch_dir, seed).items():
        last, kept, sessions = {}, [], []
        for ts, item in clicks:
            if ts - last.get(item, -9) > 2:
                kept.append((ts, item))
            last[item] = ts
        for ts, item in kept:
            if not sessions or ts - sessions[-1][-1][0] > 1800:
                sessions.append([])
            sessions[-1].append((ts, item))
        want |= {(uid, s[0][0], s[-1][0], len(s), len({i for _, i in s})) for s in sessions}
    assert {tuple(r) for r in behaviour.reading_sessions(spark, scratch_dir).collect()} == want


def test_examination_equals_a_loop_over_impressions(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        slot, item = rng.randrange(1, 6), rng.randrange(30)
        rows.append((slot, f"i{item}", rng.random() < (1 - slot / 7) * (item / 40)))
    rows += [(9, "always", True), (9, "i1", True), (10, "never", False)]
    e, a = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(20):
        slots, items = defaultdict(list), defaultdict(list)
        for slot, item, clicked in rows:
            x, y = e[slot], a[item]
            slots[slot].append(1 if clicked else x * (1 - y) / (1 - x * y))
            items[item].append(1 if clicked else y * (1 - x) / (1 - x * y))
        e = {s: sum(w) / len(w) for s, w in slots.items()}
        a = {i: sum(w) / len(w) for i, w in items.items()}
    got = examination.slot_examination(spark.createDataFrame(rows, "slot int, item string, clicked boolean")).collect()
    assert {r.slot: r.examination for r in got} == pytest.approx(e)
    assert {r.slot: (r.impressions, r.clicks) for r in got} == {
        s: (sum(r[0] == s for r in rows), sum(r[0] == s and r[2] for r in rows)) for s in e}


def test_examination_sends_no_items_to_the_driver(spark, monkeypatch):
    plans, write = [], examination.materialize
    monkeypatch.setattr(examination, "materialize", lambda df, *parts: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(df, *parts))[1])
    rows = [(slot, f"i{item}", item > slot) for slot in range(3) for item in range(9)]
    examination.slot_examination(spark.createDataFrame(rows, "slot int, item string, clicked boolean"), rounds=2)
    # Only the slots are joined, which may be broadcast.
    assert [plan.count("Join") for plan in plans] == [0, 1, 1]


def test_heavy_users_keep_the_stated_error(spark, scratch_dir):
    # A few users around the limit, in a log with far more users than the summary holds.
    counts = {"a": 40_000, "b ": 2_100, "c": 1_700, "null": 90_000}
    rows = spark.range(200_000 - sum(n for u, n in counts.items() if u != "null")).selectExpr("CONCAT('u', id) AS uid")
    for uid, n in counts.items():
        rows = rows.union(spark.range(n).selectExpr(f"'{uid}' AS uid"))
    for log in ("click_log", "detail_show_log", "web_show_log", "app_show_log", "visit_log"):
        (rows if log == "visit_log" else rows.limit(0)).repartition(6).write.parquet(f"{scratch_dir}/{log}.parquet")
    found = behaviour.heavy_log_users(spark, scratch_dir).collect()
    assert {(r.log, r.uid) for r in found} == {("visit", "a"), ("visit", "b ")}
    assert all(r.log_rows == 200_000 and abs(r.n_rows - counts[r.uid]) <= 200 for r in found)
