"""Chat formatting with the cheapest repair of illegal turns.

A legal conversation starts with a system or a user turn; then user and
assistant take turns.  Real logs break this: roles are missing or wrong, two
turns of one speaker follow each other, the first user turn is lost.  For every
logged turn the repair may keep its role, change it, merge it with the turn
before, or put an empty turn in front of it.  Each has a cost, and dynamic
programming over the legal sequences finds the cheapest repair of the whole
conversation.

A conversation may be larger than one task can hold.  The log is cut into
parts of bounded size in conversation order.  For a conversation that crosses
parts, each part first reports the cheapest cost from every role at its start to
every role at its end.  Adding these up gives the costs with which each part
starts.  With them every part repeats the search that one task would do, so the
roles do not depend on where the log was cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefpairs.tables import materialize

ROLES = ("user", "assistant", "system")
START = "start"
#: Costs of a repair.  Changing a known role costs more than the two merges it can save, so that
#: several turns of one speaker stay theirs.  A missing or unknown role has nothing to lose by a change.
CHANGE, MERGE, INSERT, NAME = 2.5, 1.0, 1.5, 0.5
#: Follows at no cost, and follows after an empty user or assistant turn.
LEGAL = {(START, "system"), (START, "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
FILLED = {(START, "assistant"): "user", ("system", "assistant"): "user"}
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def step_cost(before: str, role: str, logged: str | None) -> float:
    """The cost of giving a turn logged as ``logged`` the role ``role`` after a turn of ``before``."""
    change = 0.0 if role == logged else CHANGE if logged in ROLES else NAME
    if (before, role) in LEGAL:
        return change
    if before == role:
        return change + MERGE
    return change + INSERT if (before, role) in FILLED else float("inf")


def cheapest_roles(logged: list[str | None], start: dict[str, float] | None = None,
                   last: str | None = None) -> tuple[float, list[str]]:
    """The cheapest legal roles from the turn before the first one on, and their cost.

    ``start`` has the cost of each role ahead of the first turn, ``last`` is the
    role that the last turn must get.  From the last turn back, the first in the
    order of ROLES wins among equal costs.
    """
    costs, back = start or {START: 0.0}, []
    for role in logged:
        best = {to: min((cost + step_cost(of, to, role), i, of) for i, (of, cost) in enumerate(costs.items()))
                for to in ROLES}
        back.append({to: of for to, (_, _, of) in best.items()})
        costs = {to: cost for to, (cost, _, _) in best.items()}
    roles = [last or min(costs, key=costs.get)]
    for of in reversed(back):
        roles.append(of[roles[-1]])
    return costs[roles[0]], roles[::-1]


def render(before: str, role: str, text: str | None, final: bool) -> str:
    """The piece that a turn adds to the conversation's text; markers inside the turn are broken up."""
    content = (text or "").replace("<|", "< |")
    piece = "\n" + content if before == role else "".join(
        ["" if before == START else CLOSE,
         OPEN.format(FILLED[before, role]) + CLOSE if (before, role) in FILLED else "", OPEN.format(role), content])
    return piece + CLOSE if final else piece


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[list]:
    """The successive turns of each conversation in each part; a part fits in one task."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, turns in groupby(rows, key=lambda row: (row.part, row.conv_id)):
        yield list(turns)


def _reports(crossing: DataFrame, report: Callable[[list, str, str], tuple], befores: tuple[str, ...], of: str) -> list[tuple]:
    """``(conv_id, part, before, last, report)`` for each part of a conversation and each pair of roles, in order."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turns in _segments(batches):
            yield pd.DataFrame([(turns[0].conv_id, turns[0].part, before, last, report(turns, before, last))
                                for before in befores for last in ROLES], columns=["conv_id", "part", "before", "last", "report"])

    rows = _in_order(crossing).mapInPandas(collect, f"conv_id string, part int, before string, last string, report {of}").collect()
    return sorted(map(tuple, rows), key=lambda r: (str(r[0]), r[1]))


def _cuts(placed: DataFrame) -> dict[tuple, tuple[dict[str, float], str, bool]]:
    """For each part of a conversation that crosses parts: the costs at its start, its last role, whether it ends there.

    At most one conversation crosses from a part to the next, so this holds no
    more than two entries for each part.
    """
    ids = placed.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select(
        F.col("conv_id").alias("id"))
    crossing = placed.join(F.broadcast(ids), F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")

    def cost(turns: list, before: str, last: str) -> float:
        return cheapest_roles([t.role for t in turns], {before: 0.0}, last)[0]

    starts: dict[tuple, dict[str, float]] = {}
    ends: dict[str | None, str] = {}
    for conv_id, mine in groupby(_reports(crossing, cost, (START, *ROLES), "double"), key=lambda r: r[0]):
        costs = {START: 0.0}
        for part, table in groupby(mine, key=lambda r: r[1]):
            starts[conv_id, part] = costs
            found = {(before, last): more for _, _, before, last, more in table}
            costs = {to: min(so_far + found[of, to] for of, so_far in costs.items()) for to in ROLES}
        ends[conv_id] = min(costs, key=costs.get)

    def role_before(turns: list, _: str, last: str) -> str:
        return cheapest_roles([t.role for t in turns], starts[turns[0].conv_id, turns[0].part], last)[1][0]

    cuts: dict[tuple, tuple[dict[str, float], str, bool]] = {}
    for conv_id, mine in groupby(_reports(crossing, role_before, (START,), "string"), key=lambda r: r[0]):
        last, final = ends[conv_id], True
        for part, table in groupby(reversed(list(mine)), key=lambda r: r[1]):
            cuts[conv_id, part] = starts[conv_id, part], last, final
            last, final = {to: before for _, _, _, to, before in table}[last], False
    return cuts


def _in_order(placed: DataFrame) -> DataFrame:
    return placed.repartition("part").sortWithinPartitions("part", "position")


def format_chats(turns: DataFrame) -> DataFrame:
    """Repairs and renders conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns one row per row of ``turns``: ``conv_id``, ``turn``,
    ``position`` (rises within a conversation), ``logged_role``, ``role`` (as
    repaired) and ``rendered``.  The pieces of a conversation, joined by position,
    are its text.  Turns are ordered by ``turn``, nulls last, then by role and
    text.  A null text is an empty turn, repeated rows are turns of their own,
    and rows without conv_id form one conversation.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("text"), F.col("text")]
    placed, _ = materialize(
        turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order[:4]).sortWithinPartitions(*order).select(
            *[F.col(c).cast("string").alias(c) for c in ("conv_id", "turn")], "role", "text",
            F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position")), "chat", "placed")
    cuts = _cuts(placed)

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for segment in _segments(batches):
            start, last, final = cuts.get((segment[0].conv_id, segment[0].part), (None, None, True))
            _, (before, *roles) = cheapest_roles([t.role for t in segment], start, last)
            for i, (t, role) in enumerate(zip(segment, roles, strict=True)):
                ends = final and i == len(segment) - 1
                out.append((t.conv_id, t.turn, t.position, t.role, role, render(before, role, t.text, ends)))
                before = role
            if len(out) >= 1000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if out:
            yield pd.DataFrame(out, columns=columns)

    columns = ["conv_id", "turn", "position", "logged_role", "role", "rendered"]
    return _in_order(placed).mapInPandas(
        repair, "conv_id string, turn string, position long, logged_role string, role string, rendered string").select(
        *[F.col(c).cast(turns.schema[c].dataType).alias(c) for c in ("conv_id", "turn")], *columns[2:])
