"""Exact copies, similar documents and similar vectors against brute force."""

from __future__ import annotations

import hashlib
import re
import time
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from prefpairs.llm import exact_dedup, shingle_join, vectors
from prefpairs.tables import materialize, shared_dir

DOCS = "doc_id long, text string, lang string, row long"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def components(nodes, links):
    """The least node reachable from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def copies_of_everything():
    long = "".join(chr(97 + i * i % 26) for i in range(20_000))
    texts = ["a b", "ab", " a\tb ", None, "", " \n", "ba", long, long[:9000] + " " + long[9000:], long[:-1] + "!", long[:4096],
             "é ", "é  ", "é"]
    return [(i, t, "en", i) for i, t in enumerate(texts)]


def test_long_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(30, numPartitions=1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 150000) AS text")
    assert shingle_join.drop_similar(docs, shingle_join.Similarity(words=5, num=4, den=5)).count() == 30

    def sizes(batches):
        return (batch[["doc_id"]][:1].assign(chars=batch["text"].str.len().sum()) for batch in batches)

    found = [r.chars for r in docs.mapInPandas(sizes, "doc_id long, chars long").collect()]
    assert sum(found) > 20_000_000 and max(found) < 6_000_000


def test_exact_copies_equal_grouping_by_text(spark):
    docs = copies_of_everything()
    groups = defaultdict(list)
    for i, text, _, _ in docs:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
            for key, g in groups.items() for _, i in g}
    frame = spark.createDataFrame(docs, DOCS)
    assert set(map(tuple, exact_dedup.exact_duplicates(frame).collect())) == want
    kept = exact_dedup.drop_exact_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {keep for _, keep, _, _, _ in want}


def stored_bytes(spark, name):
    folder = Path(shared_dir(spark, "prefpairs", name))
    return sum(f.stat().st_size for f in folder.rglob("*.parquet"))


def test_no_copy_of_single_texts_stays_on_disk(spark):
    rng = np.random.default_rng(5)
    texts = [rng.bytes(20_000).hex() for _ in range(40)]
    frame = spark.createDataFrame([(i, t, "en", i) for i, t in enumerate([*texts, texts[0]])], DOCS)
    before = stored_bytes(spark, "exact_dedup")
    kept = exact_dedup.drop_exact_duplicates(frame)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == list(enumerate(texts))
    assert stored_bytes(spark, "exact_dedup") - before < 100_000


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" "))}


def test_stored_tables_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffle_files(spark), spark.conf.get(setting)
    stored, _ = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "test", "counts")
    deadline = time.time() + 10  # Spark deletes them in the background
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 100 and spark.conf.get(setting) == value


def test_of_repeated_rows_one_stays(spark):
    frame = spark.createDataFrame([(1, "x", None, None)] * 3 + [(None, "x y", None, None)] * 2, DOCS)
    assert exact_dedup.drop_exact_duplicates(frame).count() == 2


@pytest.mark.parametrize("words, num, den", [(3, 9, 10), (5, 4, 5)])
def test_similar_documents_equal_brute_force(spark, words, num, den):
    made_up = [None, "", " \n", "A b", "a  B", "a", "a b c", "a b c d"]
    # Copies of one text with changes of their own, and long texts that differ in ever longer passages.
    made_up += [" ".join(f"w{j}" if (j * 7 + i) % 97 > i % 5 else f"x{i}" for j in range(150)) for i in range(60)]
    made_up += [" ".join(f"h{j if j > i * 30 else -j}" for j in range(6000)) for i in range(12)]
    made_up += [made_up[20], made_up[20].upper()]
    sets = {}
    for i, text in enumerate(made_up):
        found = [w for w in SPACE.split((text or "").lower()) if w]
        runs = {tuple(found[k:k + words]) for k in range(len(found) - words + 1)}
        sets[i] = runs or ({tuple(found)} if found else set())
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and len(sets[a] & sets[b]) * den >= num * len(sets[a] | sets[b])]
    least = components(sets, links)
    frame = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(made_up)], DOCS)
    rule = shingle_join.Similarity(words, num, den)
    got = {tuple(r) for r in shingle_join.similar_groups(frame, rule).collect()}
    assert got == {(i, len(s), least[i]) for i, s in sets.items()}
    assert {r.doc_id for r in shingle_join.drop_similar(frame, rule).collect()} == set(least.values())


def test_heavy_sets_meet_in_inverted_lists():
    rule = shingle_join.Similarity(3, 9, 10)
    text = [f"w{i}" for i in range(2000)]
    a, b = shingle_join.shingle_sets([" ".join(text), " ".join(text[:1900])], 3)
    for heavy_from in (1, 1900, 1950, 10_000):
        keys = [set(shingle_join.candidate_keys(s, rule, heavy_from).tolist()) for s in (a, b)]
        assert keys[0] & keys[1]


def test_the_boundary_moves_with_the_number_of_large_sets():
    rule = shingle_join.Similarity(3, 9, 10)
    few = shingle_join.heavy_boundary({10: 1000, 20: 3}, rule)
    many = shingle_join.heavy_boundary({10: 1000, 20: 100_000}, rule)
    assert few < many


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    made_up = [(centres[i % 12] + rng.normal(size=16) * 0.25 * (i % 3)).astype("f4").tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [1.0], [2.0], made_up[0]]
    rows = list(enumerate(made_up + odd))
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in combinations(unit, 2) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    least = components([i for i, _ in rows], links)
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = {(i, count[i], least[i], least[i] == i) for i, _ in rows}
    for tile_rows in (8192, 64):
        assert {tuple(r) for r in vectors.link_vectors(frame, 0.9, tile_rows).collect()} == want


def test_rows_that_come_twice_count_as_links(spark):
    v = [[1.0, 0.0], [0.99, 0.1], [0.0, 1.0]]
    frame = spark.createDataFrame([(i, v[i]) for i in (0, 1, 2)] * 2 + [(3, None)] * 2, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in vectors.link_vectors(frame, 0.9).collect())
    assert got == [(0, 3, 0, True)] * 2 + [(1, 3, 0, False)] * 2 + [(2, 1, 2, True)] * 2 + [(3, 0, 3, True)] * 2


def test_only_vectors_with_similar_ones_are_looked_at_in_pairs():
    rng = np.random.default_rng(5)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.normal(size=(500, 64)), rng.normal(size=(400, 64))))
    b[[7, 9]], a[301] = a[130], b[20]
    blocks = vectors._links(a, b, 0.9, same=False)
    assert [(x.tolist(), y.tolist()) for x, y, _ in blocks] == [([130], [7, 9]), ([301], [20])]
    blocks = vectors._links(b, b, 0.9, same=True)
    assert [(x.tolist(), y.tolist(), bits.tolist()) for x, y, bits in blocks] == [([7, 9], [7, 9], [[64], [128]])]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert shingle_join.similar_groups(docs, shingle_join.Similarity(3, 9, 10)).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
