"""Repair the roles of chat turns at least cost, and render the conversations.

A legal conversation is an optional system turn, then user and assistant in turn,
ending with the assistant. For each turn the repair may keep its role, relabel it,
merge it into the turn before, or insert an empty turn ahead of it. Dynamic
programming over the roles finds the cheapest sequence.

A conversation of any length is cut into segments of consecutive turn numbers. Each
segment is reduced to a small matrix: the least cost from any role before it to any
role at its end. Only these matrices meet in one task, to choose the roles at the
segments' borders; then all segments are repaired and rendered side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import read_table, ship_package, write_once

ROLES = ["system", "user", "assistant"]
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
MERGE, RELABEL, INSERT = 2, 3, 4
SEGMENT = 512
START = 3
_NEVER = 1 << 40
#: Roles that may follow each state, START last.
_FOLLOWS = [{1}, {2}, {1}, {0, 1}]


def _moves() -> list[list[tuple[int, str, list[int]]]]:
    """For each state before a turn and each role it gets: the least cost, how, and
    the empty turns inserted before it."""
    table = []
    for before in range(4):
        row = []
        for role in range(3):
            ways = [(0, "keep", [])] if role in _FOLLOWS[before] else []
            ways += [(MERGE, "merge", [])] if role == before else []
            ways += [(INSERT, "insert", [x]) for x in sorted(_FOLLOWS[before]) if role in _FOLLOWS[x]]
            ways += [
                (2 * INSERT, "insert", [x, y]) for x in sorted(_FOLLOWS[before]) for y in sorted(_FOLLOWS[x]) if role in _FOLLOWS[y]
            ]
            row.append(min(ways, key=lambda w: w[0], default=(_NEVER, "", [])))
        table.append(row)
    return table


MOVES = _moves()
#: What it costs to end after each state: the assistant's answer may have to be added.
ENDS = [2 * INSERT, INSERT, 0, 0]


def _read_role(role: str | None) -> int | None:
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else None


def _step(before: int, role: int | None, to: int) -> int:
    return MOVES[before][to][0] + RELABEL * (role != to)


def cost_matrix(roles: list[int | None]) -> list[int]:
    """Least cost from each of the 4 states to each of the 3 roles, row by row."""
    out = []
    for start in range(4):
        costs = [0 if s == start else _NEVER for s in range(4)]
        for role in roles:
            costs = [min(costs[s] + _step(s, role, to) for s in range(4)) for to in range(3)] + [_NEVER]
        out += costs[:3]
    return out


def best_roles(roles: list[int | None], entry: int = START, exit_role: int | None = None) -> list[int]:
    """The cheapest roles for the turns, from state ``entry`` to ``exit_role``, or to
    the end of the conversation. Of equal ways the one with the earlier role wins."""
    costs, back = [0 if s == entry else _NEVER for s in range(4)], []
    for role in roles:
        came = [min(range(4), key=lambda s: costs[s] + _step(s, role, to)) for to in range(3)]
        costs = [costs[s] + _step(s, role, to) for to, s in enumerate(came)] + [_NEVER]
        back.append(came)
    last = exit_role if exit_role is not None else min(range(3), key=lambda s: costs[s] + ENDS[s])
    path = []
    for came in reversed(back):
        path.append(last)
        last = came[last]
    return path[::-1]


def border_roles(matrices: list[list[int]]) -> list[int]:
    """The role at the end of each segment of one conversation."""
    ahead = [ENDS[:3]]
    for m in reversed(matrices[1:]):
        ahead.append([min(m[3 * s + to] + ahead[-1][to] for to in range(3)) for s in range(3)])
    state, path = START, []
    for m, rest in zip(matrices, reversed(ahead)):
        state = min(range(3), key=lambda to: m[3 * state + to] + rest[to])
        path.append(state)
    return path


def _header(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


_CLOSE = "<|im_end|>\n"


def render(turns: list[tuple[str | None, str | None]], entry: int = START, exit_role: int | None = None) -> Iterator[tuple[str, str, str]]:
    """``(new role, action, text)`` per turn ``(role, text)``; the texts joined are
    the rendered conversation. ``exit_role`` is None at its end, which closes it."""
    roles = [_read_role(role) for role, _ in turns]
    state = entry
    for i, (role, to) in enumerate(zip(roles, best_roles(roles, entry, exit_role))):
        _, how, empty = MOVES[state][to]
        text = turns[i][1] or ""
        if how == "merge":
            out = "\n\n" + text
        else:
            out = ("" if state == START else _CLOSE) + "".join(_header(x) + _CLOSE for x in empty) + _header(to) + text
        if exit_role is None and i == len(turns) - 1:
            out += _CLOSE + "".join(_header(x) + _CLOSE for x in range(to + 1, 3))
        yield ROLES[to], how if role == to else f"relabel+{how}" if how != "keep" else "relabel", out
        state = to


def _segments(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Rows of one segment at a time from batches sorted by it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=lambda r: tuple(r[k] for k in keys)):
        yield list(group)


def repaired(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, new_role, action, rendered)``, one row per row of
    ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). Joined in order of
    ``turn``, then of role and text where turns repeat, ``rendered`` is the whole
    conversation. Unknown and NULL roles take whatever role costs least, NULL texts
    are empty, NULL turns come first, and rows without ``conv_id`` are one
    conversation."""
    ship_package(turns.sparkSession)
    part = F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(1 << 62))).alias("part")
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(-(1 << 62))).alias("conv"), part, "conv_id", "turn", "role", "text")
    order = ["conv", "part", "turn", "role", "text"]

    def reduce_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _segments(batches, ["conv", "part"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv": own[0]["conv"], "part": own[0]["part"], "costs": cost_matrix([_read_role(r["role"]) for r in own])}],
                schema=pa.schema({"conv": pa.int64(), "part": pa.int64(), "costs": pa.list_(pa.int64())}),
            )

    def choose_borders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _segments(batches, ["conv"]):
            ends = border_roles([r["costs"] for r in own])
            out = [{"conv": r["conv"], "part": r["part"], "entry": e, "exit": x} for r, e, x in zip(own, [START, *ends], [*ends[:-1], None])]
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema({"conv": pa.int64(), "part": pa.int64(), "entry": pa.int32(), "exit": pa.int32()}))

    def render_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "new_role": pa.string(), "action": pa.string(), "rendered": pa.string()}
        held: list[dict] = []
        for own in _segments(batches, ["conv", "part"]):
            entry = START if own[0]["entry"] is None else own[0]["entry"]
            for r, (role, action, text) in zip(own, render([(r["role"], r["text"]) for r in own], entry, own[0]["exit"])):
                held.append({k: r[k] for k in ("conv_id", "turn", "role")} | {"new_role": role, "action": action, "rendered": text})
            if len(held) >= 1000:
                yield pa.RecordBatch.from_pylist(held, schema=pa.schema(kinds))
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=pa.schema(kinds))

    # Most conversations are one segment, whose borders are known.
    long_ones = write_once(
        rows.groupBy("conv").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("conv"), "long-conversations"
    )
    thin = rows.join(long_ones, "conv", "left_semi").repartition("conv", "part").sortWithinPartitions(*order).select("conv", "part", "role")
    costs = write_once(thin.mapInArrow(reduce_segments, "conv long, part long, costs array<long>"), "segment-costs")
    borders = write_once(
        costs.repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(choose_borders, "conv long, part long, entry int, exit int"), "borders"
    )
    placed = rows.join(borders, ["conv", "part"], "left").repartition("conv", "part").sortWithinPartitions(*order)
    return placed.select("conv", "part", "conv_id", F.col("turn").cast("long"), "role", "text", "entry", "exit").mapInArrow(
        render_segments, "conv_id long, turn long, role string, new_role string, action string, rendered string"
    )


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation of ``conversations``, repaired and rendered."""
    return repaired(read_table(spark, base_dir, "conversations"))
