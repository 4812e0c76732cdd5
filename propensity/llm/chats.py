"""Repair the roles of conversations at minimum cost and render them for training.

Legal conversations are an optional system message and then user and assistant
in turns.  For every turn, dynamic programming weighs keeping it, merging it
into the message before, giving it another role, and inserting an empty
message in front of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.tables import stored

ROLES = ("", "system", "user", "assistant")  # the state before any message, then the role of the last one
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, GUESS, INSERT = 1, 2, 1, 3
FAR = 1 << 40
#: Turns of one part; longer conversations are repaired across parts and rendered part by part.
PART = 1024


def _moves(state: int, role: int) -> dict[int, tuple[int, str, int]]:
    """Per new state, the cheapest (cost, "" or "merge" or "insert", inserted role); role 0 is unknown."""
    out = {}
    for new in (1, 2, 3):
        cost = 0 if new == role else RELABEL if role else GUESS
        if new in NEXT[state]:
            out[new] = (cost, "", 0)
        elif new == state:
            out[new] = (cost + MERGE, "merge", 0)
        else:
            between = next((m for m in NEXT[state] if new in NEXT[m]), 0)
            if between:
                out[new] = (cost + INSERT, "insert", between)
    return out


MOVES = {(s, r): _moves(s, r) for s in range(4) for r in range(4)}


def role_code(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def best_path(roles: Sequence[int], start: int, end: int | None = None) -> tuple[int, list[int]]:
    """Cost and states after each turn of the cheapest repair from one state to another (or to any)."""
    costs, back = {start: 0}, []
    for role in roles:
        new: dict[int, tuple[int, int]] = {}
        for state, cost in costs.items():
            for to, (more, _, _) in MOVES[state, role].items():
                new[to] = min(new.get(to, (FAR, 0)), (cost + more, state))
        back.append(new)
        costs = {s: c for s, (c, _) in new.items()}
    if end is None:
        end = min(costs, key=lambda s: (costs[s], -s))
    states = [end]
    for step in reversed(back):
        states.append(step[states[-1]][1])
    return costs.get(end, FAR), states[::-1][1:]


def escaped(text: str | None) -> str:
    """``text`` with ``<|`` as ``<||``, so that no turn can hold a mark; replacing it back restores the text."""
    return (text or "").replace("<|", "<||")


def render(turns: Sequence[dict], start: int, end: int | None, last: bool) -> dict:
    """Text and repair counts of one part of a conversation."""
    codes = [role_code(t["role"]) for t in turns]
    cost, states = best_path(codes, start, end)
    out, state = [], start
    counts = {"merged": 0, "relabelled": 0, "inserted": 0}
    for turn, code, new in zip(turns, codes, states, strict=True):
        _, action, between = MOVES[state, code][new]
        if action == "merge":
            out.append("\n")
            counts["merged"] += 1
        else:
            opened = [between, new] if between else [new]
            for role in opened:
                out.append(("<|end|>\n" if state else "") + f"<|{ROLES[role]}|>\n")
                state = role
            counts["inserted"] += bool(between)
        counts["relabelled"] += new != code
        out.append(escaped(turn["text"]))
        state = new
    return {"text": "".join(out) + ("<|end|>\n" if last else ""), "turns": len(turns), "cost": cost, **counts}


def _cost(codes: Sequence[int], start: int, end: int) -> int:
    costs = {start: 0}
    for code in codes:
        new: dict[int, int] = {}
        for state, cost in costs.items():
            for to, (more, _, _) in MOVES[state, code].items():
                new[to] = min(new.get(to, FAR), cost + more)
        costs = new
    return costs.get(end, FAR)


def _bridged(frame: pd.DataFrame) -> pd.DataFrame:
    """States in which the parts of one long conversation begin and end, from their cost tables."""
    frame = frame.sort_values("part")
    costs, back = {0: 0}, []
    for table in frame["costs"]:
        new: dict[int, tuple[int, int]] = {}
        for state, cost in costs.items():
            for to in range(4):
                more = table[state * 4 + to]
                if more < FAR:
                    new[to] = min(new.get(to, (FAR, 0)), (cost + more, state))
        back.append(new)
        costs = {s: c for s, (c, _) in new.items()}
    ends = [min(costs, key=lambda s: (costs[s], -s))]
    for step in reversed(back):
        ends.append(step[ends[-1]][1])
    ends.reverse()
    part = frame["part"].to_numpy()
    return pd.DataFrame({"conv": frame["conv"], "part": part, "begin": ends[:-1], "end": ends[1:], "last": part == part[-1]})


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, text, turns, cost, merged, relabelled, inserted) from (conv_id, turn, role, text).

    Turns are taken by number, then role and text; repeated rows stay repeated
    turns.  Unknown and null roles are guessed, and null texts are empty.  Marks
    inside a text are escaped, so it can't open a turn of its own.  A
    conversation has one row unless its turn numbers span more than ``PART``;
    the texts of its parts then join to the whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.floor(F.coalesce("turn", F.lit(0)) / PART).cast("long").alias("part"),
        F.struct("turn", "role", "text").alias("t"),
    )
    parts = stored(rows.groupBy("conv", "part").agg(F.array_sort(F.collect_list("t")).alias("turns")), "chat-parts")
    long = parts.groupBy("conv").count().where("count > 1").select("conv")

    def costed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tables = []
            for roles in frame["roles"]:
                codes = [role_code(r) for r in roles]
                ends = [(s, e) for s in range(4) for e in range(4)]
                tables.append([_cost(codes, s, e) for s, e in ends])
            yield frame[["conv", "part"]].assign(costs=tables)

    tables = parts.join(long, "conv").select("conv", "part", F.col("turns.role").alias("roles"))
    tables = tables.mapInPandas(costed, f"conv {kind}, part long, costs array<long>")
    bridges = tables.groupBy("conv").applyInPandas(_bridged, f"conv {kind}, part long, begin int, end int, last boolean")
    work = parts.join(stored(bridges, "chat-bridges"), ["conv", "part"], "left")

    def rendered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [
                render(t, 0 if pd.isna(b) else int(b), None if pd.isna(e) else int(e), bool(pd.isna(last) or last))
                for t, b, e, last in zip(frame["turns"], frame["begin"], frame["end"], frame["last"], strict=True)
            ]
            yield pd.concat([frame[["conv", "part"]].reset_index(drop=True), pd.DataFrame(made)], axis=1)

    out = work.mapInPandas(
        rendered, f"conv {kind}, part long, text string, turns int, cost long, merged int, relabelled int, inserted int"
    )
    return out.withColumnRenamed("conv", "conv_id")
