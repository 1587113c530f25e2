"""How clearly settings of the edit costs tell the labels of panel members apart."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqmatch.functions.scoring import panel_costs_by_row
from seqmatch.operators.panel import collect_panel


def label_gaps(panel: DataFrame, costs: Iterable[tuple[int, int, int]]) -> DataFrame:
    """One row per triple of insertion, deletion and substitution costs, and how well it separates the labels.

    Every labelled member is scored against all others.  Its gap is how much
    nearer its own label is than any other, as a share of the greater of both
    scores; members whose label or whose opposite is missing have none.
    ``best`` marks the triple with most gaps above 0, then the largest least
    gap, then the smallest costs.  Multiples of a triple give equal figures.
    """
    triples = sorted({tuple(t) for t in costs})
    if any(len(t) != 3 or any(int(v) != v or v < 1 for v in t) for t in triples):
        raise ValueError("costs must be triples of positive integers")
    reduced = [(*map(int, t), *(int(v) // math.gcd(*map(int, t)) for v in t)) for t in triples]
    asked = panel.sparkSession.createDataFrame(reduced, "ins int, del int, sub int, i int, d int, s int")

    labelled = panel.where("label is not null")
    members = collect_panel(labelled)
    refs = F.array(*[F.lit(i) for i in members.ids]).cast("array<string>")
    lengths = F.array(*[F.lit(n) for n in members.lengths]).cast("array<int>")
    # One row per setting and member, dealt evenly over the tasks: each is a whole pass over the panel.
    rows = labelled.select("ref_id", "label", "sequence").crossJoin(F.broadcast(asked.select("i", "d", "s").distinct()))
    tasks = max(1, min(len(members) * len(reduced), 8 * panel.sparkSession.sparkContext.defaultParallelism))
    costed = rows.repartition(tasks, "ref_id", "i", "d", "s").withColumn(
        "cost", panel_costs_by_row("sequence", "i", "d", "s", members.sequences))
    pairs = costed.select("i", "d", "s", "ref_id", "label", F.length("sequence").alias("n"), F.explode(
        F.arrays_zip(refs.alias("other_id"), lengths.alias("m"), F.col("cost").alias("cost"))).alias("p")
    ).where("ref_id <> p.other_id")
    labels = F.broadcast(labelled.select(F.col("ref_id").alias("other_id"), F.col("label").alias("other_label")))
    score = F.lit(100.0) * F.col("p.cost") / (F.greatest("n", "p.m") * F.greatest("i", "d", "s"))
    scored = pairs.withColumn("score", score).join(labels, F.col("p.other_id") == F.col("other_id"))
    same = F.col("label") == F.col("other_label")
    nearest = scored.groupBy("i", "d", "s", "ref_id").agg(
        F.min(F.when(same, F.col("score"))).alias("own"), F.min(F.when(~same, F.col("score"))).alias("other"))
    greater = F.greatest("own", "other")
    gap = F.when(F.col("own").isNotNull() & F.col("other").isNotNull(),
                 F.when(greater == 0, F.lit(0.0)).otherwise((F.col("other") - F.col("own")) / greater))
    gaps = nearest.withColumn("gap", gap).groupBy("i", "d", "s").agg(
        F.count("gap").alias("n_members"), F.count_if(F.col("gap") > 0).alias("n_correct"),
        F.min("gap").alias("min_gap"), F.avg("gap").alias("mean_gap"))
    none = F.lit(0).cast("long")
    out = asked.join(gaps, ["i", "d", "s"], "left").select(
        "ins", "del", "sub", F.coalesce("n_members", none).alias("n_members"),
        F.coalesce("n_correct", none).alias("n_correct"), "min_gap", "mean_gap")
    # One row per triple asked for, so that a single task can rank them.
    order = Window.partitionBy(F.lit(0)).orderBy(
        F.desc("n_correct"), F.round("min_gap", 9).desc_nulls_last(), "ins", "del", "sub")
    return out.withColumn("best", F.row_number().over(order) == 1)
