"""Chat formatting: repair the order of roles at least cost, then render.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, the user first.  Dynamic programming over
the automaton of legal turns picks, for every turn, whether to keep its role,
relabel it, merge it with the turn before, or insert an empty turn between.

Long conversations are cut into parts of bounded size.  A part is summed up
by its least cost from each state to each state; with these tables the best
states at the cuts are found first, and the parts are then repaired apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqmatch.llm.tables import save

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn; the others are the last turn's role
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, RELABEL, NAME, INSERT = 2, 3, 1, 5  # costs; NAME gives a role to a turn without a known one
PART_TURNS = 512


def _steps() -> list[tuple[int, int, int, tuple[int, ...], bool]]:
    """``(cost, from, to, inserted roles, merged)`` of every way to add a turn."""
    steps = [(MERGE, r, r, (), True) for r in range(3)]
    for state, after in NEXT.items():
        for role in after:
            steps.append((0, state, role, (), False))
            steps += [(INSERT, state, then, (role,), False) for then in NEXT[role]]
    return steps


STEPS = _steps()


def least_costs(roles: list[str | None], enter: int) -> tuple[list[float], list[list[int]]]:
    """Least cost to end in each state, and the step taken to each state at each turn."""
    cost, taken = [np.inf] * 4, []
    cost[enter] = 0
    for role in roles:
        after, by = [np.inf] * 4, [-1] * 4
        for i, (price, a, b, _, _) in enumerate(STEPS):
            label = 0 if role == ROLES[b] else RELABEL if role in ROLES else NAME
            if cost[a] + price + label < after[b]:
                after[b], by[b] = cost[a] + price + label, i
        cost = after
        taken.append(by)
    return cost, taken


def repaired(roles: list[str | None], texts: list[str], enter: int, leave: int) -> list[list]:
    """``[role, text, merged]`` of the repaired turns; ``merged`` marks one that continues the turn before."""
    _, taken = least_costs(roles, enter)
    path, state = [], leave
    for by in reversed(taken):
        path.append(by[state])
        state = STEPS[by[state]][1]
    turns: list[list] = []
    for text, i in zip(texts, reversed(path), strict=True):
        _, _, role, inserted, merged = STEPS[i]
        turns += [[ROLES[r], "", False] for r in inserted]
        if merged and turns:
            turns[-1][1] += "\n" + text
        else:
            turns.append([ROLES[role], text, merged])
    return turns


def render(turns: list[list]) -> str:
    """Turns as ``<|role|>`` headers and text, each ended by ``<|end|>``; control marks in a text are broken up."""
    plain = lambda text: text.replace("<|", "< |")
    out = ""
    for i, (role, text, merged) in enumerate(turns):
        out += "\n" if merged else ("" if i == 0 else "<|end|>\n") + f"<|{role}|>\n"
        out += plain(text)
    return out


def _numbered(rows: DataFrame, part_turns: int) -> DataFrame:
    """``rows`` with their ``part``: every ``part_turns`` rows of a conversation, in order, are one.

    Rows are sorted over all tasks, so that no task holds a whole
    conversation.  Only those of more than one part are looked up.
    """
    start = F.substring("text", 1, 64)  # enough to deal out the rows; whole texts would be sampled to the driver
    ordered = save(rows.repartitionByRange("conv", "turn", "role", start).sortWithinPartitions("conv", "turn", "role", "text")
                   .withColumn("at", F.monotonically_increasing_id()), "chat-turns")
    task = F.shiftright("at", 33)
    runs = ordered.groupBy("conv", task.alias("task")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    conv = Window.partitionBy("conv")
    earlier = F.sum("n").over(conv.orderBy("task")) - F.col("n")
    long = (runs.withColumns({"all": F.sum("n").over(conv), "shift": earlier - F.col("first")})
            .where(F.col("all") > part_turns).select(F.col("conv").alias("_conv"), "task", "shift"))
    found = ordered.join(long, F.col("conv").eqNullSafe(F.col("_conv")) & (task == F.col("task")), "left")
    part = F.coalesce(F.floor((F.col("at") + F.col("shift")) / part_turns), F.lit(0))
    return found.select("conv", "turn", "role", "text", part.alias("part"))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """Repaired and rendered conversations: id, ``part``, ``text``, ``n_turns``, ``cost``.

    Turns follow their number, then role and text; one without a number comes
    first.  Rows that repeat are one turn.  Roles are compared in lower case,
    and unknown or null ones take the role that fits; a null text is empty.
    A conversation may end with either side.  Conversations are one part but
    for those of more than ``part_turns`` turns; parts joined in order give
    the whole.  ``cost`` is that of the whole conversation.  Rows without
    a conversation id form one conversation.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.lower(F.trim(role_col)).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    parts = save(_numbered(rows, part_turns).groupBy("conv", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")), "chat-parts")

    @F.pandas_udf("array<double>")
    def tables(roles: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([least_costs(list(r), s)[0] for s in range(4)]) for r in roles], dtype=object)

    @F.pandas_udf("array<double>")
    def states(costs: pd.Series) -> pd.Series:
        """The state at every cut, and the whole cost at the end."""
        out = []
        for tables_of in costs:
            cost, back = np.array([np.inf] * 3 + [0.0]), []
            for table in tables_of:
                through = cost[:, None] + np.asarray(table).reshape(4, 4)
                back.append(through.argmin(axis=0))
                cost = through.min(axis=0)
            path = [int(cost.argmin())]
            for by in reversed(back):
                path.append(int(by[path[-1]]))
            out.append(np.array([*reversed(path), cost.min()], float))
        return pd.Series(out, dtype=object)

    @F.pandas_udf("text string, n_turns int")
    def rendered(roles: pd.Series, texts: pd.Series, enter: pd.Series, leave: pd.Series) -> pd.DataFrame:
        found = [repaired(list(r), list(t), int(a), int(b))
                 for r, t, a, b in zip(roles, texts, enter, leave, strict=True)]
        closed = [("<|end|>\n" if a != START and not f[0][2] else "") + render(f)
                  for f, a in zip(found, enter, strict=True)]
        return pd.DataFrame({"text": closed, "n_turns": [sum(not t[2] for t in f) for f in found]})

    summed = (parts.select("conv", "part", tables("turns.role").alias("table")).groupBy("conv")
              .agg(F.sort_array(F.collect_list(F.struct("part", "table"))).alias("parts")))
    cuts = (summed.select("conv", "parts", states("parts.table").alias("states"))
            .select("conv", F.element_at("states", -1).alias("cost"), F.size("parts").alias("n_parts"), "states",
                    F.posexplode("parts.part").alias("at", "part"))
            .select(F.col("conv").alias("_conv"), F.col("part").alias("_part"), "cost", (F.col("at") + 1 == F.col("n_parts")).alias("last"),
                    F.get("states", F.col("at")).alias("enter"), F.get("states", F.col("at") + 1).alias("leave")))
    whole = parts.join(cuts, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
    done = whole.withColumn("done", rendered("turns.role", "turns.text", "enter", "leave"))
    text = F.concat("done.text", F.when(F.col("last"), "<|end|>\n").otherwise(""))
    return done.select(F.col("conv").alias(conv_col), "part", text.alias("text"), "done.n_turns", F.col("cost").cast("long"))
