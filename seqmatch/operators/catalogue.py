"""Choosing panel members from a catalogue of sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmatch.operators.matching import spread, with_best_score, with_panel_scores
from seqmatch.operators.panel import PanelMembers

# Candidates that are decided on at a time.
ROUND_CANDIDATES = 256
PLAN_ROUNDS = 32  # rounds whose members are read as tables of their own before they are written as one


def choose_members(catalogue: DataFrame, max_pct: float, save: Callable[[DataFrame, str], DataFrame],
                   candidates: int = ROUND_CANDIDATES) -> DataFrame:
    """``ref_id, sequence`` of the members: each row of ``catalogue``, in ``ref_id`` order, that no earlier member is near.

    Near is a ``pct_diff`` of at most ``max_pct``.  Each round decides on the
    first rows left, then drops all that the new members are near to, so the
    rounds follow the number of members and not that of rows.  ``save`` writes
    a table under a name and returns it read back.  Rows have unique ids; null
    sequences are left out.
    """
    if max_pct < 0:
        raise ValueError("max_pct must not be negative")
    # Copies of a sequence stand or fall with the first of them.
    left = save(catalogue.where("sequence is not null").groupBy("sequence").agg(F.min("ref_id").alias("ref_id")), "left-0")
    chosen, turn = left.limit(0), 0
    while first := left.orderBy("ref_id").limit(candidates).collect():
        turn += 1
        group = PanelMembers(tuple(r["ref_id"] for r in first), tuple(r["sequence"] for r in first))
        own = spread(left.where(F.col("ref_id") <= group.ids[-1]), "ref_id")
        near = with_panel_scores(own, group).select("ref_id", F.transform(F.filter(
            "scores", lambda s: (s["pct_diff"] <= max_pct) & (s["ref_id"] < F.col("ref_id"))), lambda s: s["ref_id"]).alias("near"))
        taken: set[str] = set()
        for row in sorted(near.collect()):  # as many as there are candidates
            if taken.isdisjoint(row["near"]):
                taken.add(row["ref_id"])
        new = PanelMembers(*zip(*[m for m in zip(group.ids, group.sequences, strict=True) if m[0] in taken], strict=True))
        chosen = chosen.union(save(left.where(F.col("ref_id").isin(list(new.ids))), f"members-{turn}"))
        if turn % PLAN_ROUNDS == 0:
            chosen = save(chosen, f"chosen-{turn}")
        rest = with_best_score(spread(left.where(F.col("ref_id") > group.ids[-1]), "ref_id"), new)
        left = save(rest.where(F.get("scores", F.lit(0))["pct_diff"] > max_pct).select("sequence", "ref_id"), f"left-{turn}")
    return chosen.select("ref_id", "sequence")
