"""Job A and job B with their sinks: laws of the day folders, reruns, appends."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from prefpairs.plans import jobs, logs, stored_pairs
from prefpairs.sources.pairfiles import as_stored, read_pair_files, write_pairs_day

PAIR = ["uid", "pos_item", "neg_item", "show_ts"]


def bag(df, cols=PAIR):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_build_pairs_day_writes_and_rewrites_the_day(spark, sf_mid, scratch_dir):
    out = os.path.join(scratch_dir, "raw")
    built = bag(jobs.build_pairs_day(spark, sf_mid, "20240306", out_root=out))
    everyday = logs.exclude_blacklisted_pairs(spark, sf_mid).where(F.col("dt") == "20240306")
    assert built == bag(everyday)
    written = as_stored(read_pair_files(spark, out, ["20240306"]))
    as_text = Counter(tuple("null" if v is None else v for v in row) for row in built.elements())
    assert bag(written) == as_text
    jobs.build_pairs_day(spark, sf_mid, "20240306", out_root=out)
    assert bag(as_stored(read_pair_files(spark, out, ["20240306"]))) == as_text
    blacklisted = {r["uid"] for r in logs.load_blacklist(spark, sf_mid).collect()}
    assert not blacklisted & {row[0] for row in built}


def test_a_day_without_logs_clears_its_folder(spark, sf_mid, scratch_dir):
    out = os.path.join(scratch_dir, "raw")
    write_pairs_day(jobs.pairs_of_day(spark, sf_mid, "20240306"), out, "20990101")
    assert read_pair_files(spark, out, ["20990101"]).count() > 0
    assert jobs.build_pairs_day(spark, sf_mid, "20990101", out_root=out).count() == 0
    assert read_pair_files(spark, out, ["20990101"]).count() == 0


def test_day_is_required(spark, sf_mid):
    with pytest.raises(ValueError):
        jobs.pairs_of_day(spark, sf_mid, "")


def test_build_and_clean_laws(spark, sf_mid):
    raw = bag(jobs.pairs_of_day(spark, sf_mid, "20240306"))
    clean = bag(jobs.build_and_clean_pairs(spark, sf_mid, "20240306"))
    assert not clean - raw
    assert all(pos != neg and neg is not None and len(neg) > 2 for _, pos, neg, _ in clean)


def test_lines_give_the_same_pairs_as_parsed_logs(spark, sf_mid, scratch_dir):
    got = bag(jobs.build_pairs_from_lines(spark, sf_mid, "20240306", "drop", out_root=scratch_dir))
    parsed = jobs.parsed_logs_of_day(spark, sf_mid, "20240306", "drop")
    want = bag(logs.build_pairs(parsed, logs.load_blacklist(spark, sf_mid)))
    assert got == want
    with pytest.raises((ValueError, PySparkException)):
        jobs.build_pairs_from_lines(spark, sf_mid, "20240306", "fail", out_root=scratch_dir)


def test_backfill_is_resumable(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "raw")
    first = bag(jobs.backfill_pairs_range(spark, sf_small, "20240305", "20240306", out_root=out), PAIR + ["dt"])
    both = bag(jobs.backfill_pairs_range(spark, sf_small, "20240305", "20240308", out_root=out), PAIR + ["dt"])
    assert not first - both
    for day in ("20240305", "20240306", "20240307", "20240308"):
        day_rows = Counter({k[:4]: v for k, v in both.items() if k[4] == day})
        built = jobs.pairs_of_day(spark, sf_small, day)
        assert day_rows == bag(built)
        assert bag(as_stored(read_pair_files(spark, out, [day]))) == bag(built.fillna("null", PAIR[:3]))
        assert os.path.exists(os.path.join(out, f"dt={day}", "_SUCCESS"))


def test_backfill_returns_the_days_it_built(spark, sf_small):
    pairs = jobs.backfill_pairs_range(spark, sf_small, "20240305", "20240306")
    assert pairs.inputFiles() and not any("_log.parquet" in file for file in pairs.inputFiles())


def test_append_twice_doubles_every_row(spark, sf_small):
    built = bag(jobs.pairs_of_day(spark, sf_small, "20240306"))
    as_text = Counter(tuple("null" if v is None else v for v in row) for row in built.elements())
    got = bag(jobs.append_pairs_day(spark, sf_small, "20240306"))
    assert got == Counter({k: 2 * v for k, v in as_text.items()})


def test_reconcile_is_empty_for_a_stored_rebuild(spark, sf_small):
    diff = jobs.reconcile_pairs_day(spark, sf_small, "20240306")
    stored = bag(stored_pairs.stored_pairs(spark, sf_small, ["20240306"]).where(F.col("show_ts").isNotNull()))
    built = bag(jobs.pairs_of_day(spark, sf_small, "20240306").fillna("null", ["uid", "pos_item", "neg_item"]))
    keys = set(stored) | set(built)
    want = {k: (built.get(k, 0), stored.get(k, 0)) for k in keys if built.get(k, 0) != stored.get(k, 0)}
    got = {tuple(r[:4]): (r["n_built"], r["n_stored"]) for r in diff.collect()}
    assert got == want


def test_lookback_reads_each_of_eight_days_once(spark, sf_mid):
    got = bag(stored_pairs.clean_pairs_lookback(spark, sf_mid, "20240307"), PAIR + ["dt"])
    days = {k[4] for k in got}
    assert days <= {"20240229", "20240301", "20240302", "20240303", "20240304", "20240305", "20240306", "20240307"}
    rng = bag(stored_pairs.read_pairs_range(spark, sf_mid, "20240229", "20240307"), PAIR + ["dt"])
    assert not got - rng
    lines = spark.read.parquet(os.path.join(sf_mid, "pair_lines.parquet"))
    assert sum(rng.values()) == lines.where(F.col("dt").between("20240229", "20240307")).count()


def test_command_line_statuses(spark, sf_small, scratch_dir):
    from prefpairs import cli

    out = os.path.join(scratch_dir, "cli")
    with pytest.raises(SystemExit) as missing:
        cli.run(["build-pairs", "--tables", sf_small, "--out", out])
    assert missing.value.code == 2
    assert cli.run(["build-pairs", "--tables", sf_small, "--out", out, "--day", "20240306"]) == 0
    assert read_pair_files(spark, out, ["20240306"]).count() == jobs.pairs_of_day(spark, sf_small, "20240306").count()
    assert cli.run(["build-pairs", "--tables", os.path.join(scratch_dir, "missing"), "--out", out,
                    "--day", "20240306"]) == 1


def test_text_logs_give_the_pairs_of_their_lines(spark, sf_small, scratch_dir):
    from prefpairs import cli

    day, args = "20240306", []
    lines = spark.read.parquet(os.path.join(sf_small, "raw_log_lines.parquet")).where(F.col("dt") == day)
    for source in ("click", "detail", "web", "app"):
        root = os.path.join(scratch_dir, source)
        lines.where(F.col("source") == source).select("line").write.text(os.path.join(root, f"dt={day}"))
        args += [f"--{source}-log", root]
    blacklist = os.path.join(scratch_dir, "blacklist")
    spark.read.parquet(os.path.join(sf_small, "blacklist_lines.parquet")).select("line").write.text(blacklist)
    args += ["--blacklist", blacklist, "--day", day, "--on-malformed", "drop"]
    out = os.path.join(scratch_dir, "pairs")
    assert cli.run(["build-pairs-from-text", *args, "--out", out]) == 0
    want = jobs.build_pairs_from_lines(spark, sf_small, day, "drop", out_root=os.path.join(scratch_dir, "want"))
    got = bag(as_stored(read_pair_files(spark, out, [day])))
    assert got and got == bag(want.fillna("null", PAIR[:3]))
    narrow = os.path.join(scratch_dir, "narrow")
    assert cli.run(["build-pairs-from-text", *args, "--out", narrow, "--before", "1", "--after", "0"]) == 0
    fewer = bag(as_stored(read_pair_files(spark, narrow, [day])))
    assert fewer and not fewer - got and fewer != got


def test_clean_stored_days_reads_text_pairs(spark, sf_small, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    jobs.build_pairs_day(spark, sf_small, "20240306", out_root=raw)
    got = bag(jobs.clean_stored_days(spark, raw, os.path.join(scratch_dir, "clean"), "20240306"))
    text = jobs.pairs_of_day(spark, sf_small, "20240306").fillna("null", ["uid", "pos_item", "neg_item"])
    from prefpairs.operators import cleaning
    assert got == bag(cleaning.clean_pairs(text))
