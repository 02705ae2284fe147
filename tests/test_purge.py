"""Purging blacklisted users from stored days, also after a stop."""

from __future__ import annotations

import os

import pytest

from prefpairs.plans import purge

DAYS = {
    "20240301": ["u1\x01a\x01b\x011", "u2\x01a\x01b\x011", "u2\x01a\x01b\x011"],
    "20240302": ["u2\x01a\x01b\x011", "u3"],
    "20240303": ["u1\x01a", "u1"],
    "20240304": ["u1 \x01a\x01b\x011", "\x01u1", "U1\x01a\r"],
}


def store(spark, root):
    for day, lines in DAYS.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{root}/dt={day}")


def files(root, day):
    folder = f"{root}/dt={day}"
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}


def kept():
    return sorted((day, x) for day, lines in DAYS.items() for x in lines if x.split("\x01")[0] != "u1")


@pytest.fixture()
def blacklist(spark):
    return spark.createDataFrame([("u1",), ("u1",), (None,), ("u9",)], "uid string")


def test_only_affected_days_are_rewritten(spark, scratch_dir, blacklist):
    store(spark, scratch_dir)
    before = {day: files(scratch_dir, day) for day in DAYS}
    assert purge.purge_users(spark, scratch_dir, blacklist) == ["20240301", "20240303"]
    assert sorted(map(tuple, purge.stored_lines(spark, scratch_dir).collect())) == kept()
    assert all(files(scratch_dir, day) == before[day] for day in ("20240302", "20240304"))
    assert purge.purge_users(spark, scratch_dir, blacklist) == []


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])
def test_a_rerun_completes_a_stopped_purge(spark, scratch_dir, blacklist, monkeypatch, stop_at):
    """A day is written twice, to the staged copy and to its folder; the run stops inside one of the four writes."""
    store(spark, scratch_dir)
    write, calls = purge._write, []

    def stopping(rows, path, file_format):
        calls.append(path)
        write(rows.limit(0) if len(calls) == stop_at else rows, path, file_format)
        if len(calls) == stop_at:
            os.remove(f"{path}/_SUCCESS")
            raise KeyboardInterrupt

    monkeypatch.setattr(purge, "_write", stopping)
    with pytest.raises(KeyboardInterrupt):
        purge.purge_users(spark, scratch_dir, blacklist)
    monkeypatch.setattr(purge, "_write", write)
    purge.purge_users(spark, scratch_dir, blacklist)
    assert sorted(map(tuple, purge.stored_lines(spark, scratch_dir).collect())) == kept()
    assert not os.listdir(f"{scratch_dir}/_purged") or stop_at in (1, 3)
