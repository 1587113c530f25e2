"""Matching samples against the panel.

The central step, :func:`with_panel_scores`, adds to every sample row an array
with one score per panel member, sorted best first (lowest ``pct_diff``, then
smaller ``ref_id``).  Everything per sample is then read off that array
without a shuffle: the best member (classification), the runner-up (strain
calls and margins), the first k (top matches), or all of them (pair scores).
Only questions that look across samples, such as the closest sample per
reference, aggregate - and those combine partially on the map side, so the
shuffle carries a handful of rows per task.

Scoring is CPU-bound while the rows are small, so Spark's byte-based split of
the input says little about the work in a task.  :func:`spread` repartitions
samples by count before scoring.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqmatch.functions.distance import best_of_many, distance_matrix
from seqmatch.functions.scoring import (best_panel_match, levenshtein, panel_distances, pct_diff, pct_sim,
                                        weighted_panel_costs)
from seqmatch.operators.panel import MAX_PANEL_BYTES, PanelMembers, PanelTooLarge, broadcast_if_small, collect_panel

SCORE_TYPE = T.StructType([
    T.StructField("pct_diff", T.DoubleType()),
    T.StructField("ref_id", T.StringType()),
    T.StructField("distance", T.LongType()),
    T.StructField("max_len", T.LongType()),
    T.StructField("pct_sim", T.DoubleType()),
])
SCORES_TYPE = T.ArrayType(SCORE_TYPE)

# Samples per scoring task: about 10 s of work at 1,500 bases and 13 members.  Wide bands need many samples at once.
ROWS_PER_TASK = 8192

# What one task compares at a time when the panel is too large to ship whole.
BLOCK_SAMPLES, BLOCK_MEMBERS = 1024, 256
MAX_BLOCK_TASKS = 20_000


def spread(samples: DataFrame, key: str = "sample_id", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Hash-partition ``samples`` by ``key`` into enough tasks for scoring.

    The count is cheap when ``samples`` is read from a written table, which
    is how the jobs call it.
    """
    sc = samples.sparkSession.sparkContext
    n = max(math.ceil(samples.count() / rows_per_task), 2 * sc.defaultParallelism, 1)
    return samples.repartition(n, key)


def _member_arrays(members: PanelMembers) -> tuple[Column, Column]:
    ids = F.array(*[F.lit(i) for i in members.ids]).cast("array<string>")
    lens = F.array(*[F.lit(n) for n in members.lengths]).cast("array<long>")
    return ids, lens


def with_panel_scores(samples: DataFrame, members: PanelMembers, seq_col: str = "sequence",
                      method: str = "bitparallel", out: str = "scores") -> DataFrame:
    """Add ``out``: ``array<struct<pct_diff, ref_id, distance, max_len, pct_sim>>``.

    One element per panel member, sorted by ``pct_diff`` then ``ref_id``.
    ``method`` is ``"bitparallel"`` (exact, Arrow-batched) or ``"builtin"``
    (Spark's ``levenshtein``, cell by cell).  A null sequence gives a null
    array, so it never wins a match.  An empty panel gives empty arrays.
    """
    if len(members) == 0:
        return samples.withColumn(
            out, F.when(F.col(seq_col).isNotNull(), F.array().cast(SCORES_TYPE)))
    seq = F.col(seq_col)
    if method == "bitparallel":
        dists = panel_distances(seq, members.sequences)
    elif method == "builtin":
        dists = F.when(seq.isNotNull(),
                       F.array(*[levenshtein(seq, F.lit(s)) for s in members.sequences]))
    else:
        raise ValueError(f"unknown scoring method {method!r}")
    ids, lens = _member_arrays(members)
    # The length is a column of its own, or it would be counted anew for every member.
    scored = samples.withColumns({"_dist": dists, "_len": F.length(seq).cast("long")})
    scores = F.transform(
        F.col("_dist"),
        lambda d, i: F.struct(
            pct_diff(d, F.greatest("_len", lens[i])).alias("pct_diff"),
            ids[i].alias("ref_id"),
            d.alias("distance"),
            F.greatest("_len", lens[i]).alias("max_len"),
            pct_sim(d, F.greatest("_len", lens[i])).alias("pct_sim"),
        ),
    )
    return scored.withColumn(out, F.sort_array(scores)).drop("_dist", "_len")


def with_best_score(samples: DataFrame, members: PanelMembers, seq_col: str = "sequence") -> DataFrame:
    """Add ``scores`` as :func:`with_panel_scores` does, but with the best member alone.

    Bounds spare most alignments with the others.
    """
    if len(members) == 0:
        return with_panel_scores(samples, members, seq_col)
    ids, lens = _member_arrays(members)
    found = samples.withColumn("_m", best_panel_match(seq_col, members.sequences))
    d, n = F.col("_m.distance"), F.greatest(F.length(seq_col).cast("long"), lens[F.col("_m.member")])
    score = F.struct(pct_diff(d, n).alias("pct_diff"), ids[F.col("_m.member")].alias("ref_id"), d.alias("distance"),
                     n.alias("max_len"), pct_sim(d, n).alias("pct_sim"))
    return found.withColumn("scores", F.when(F.col("_m").isNotNull(), F.array(score))).drop("_m")


def score_in_blocks(samples: DataFrame, panel: DataFrame, best_only: bool = False, id_col: str = "sample_id") -> DataFrame:
    """Add ``scores`` against a panel of any size, as :func:`with_panel_scores` or :func:`with_best_score` do.

    Samples and members are dealt into blocks, every block of samples meets
    every block of members in a task, and each sample's scores come together
    at the end.  ``id_col`` tells the samples apart.
    """
    panel = panel.select("ref_id", F.col("sequence").alias("member")).where("member is not null")
    size = panel.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("member")), F.lit(0))).first()
    n_panel = max(1, math.ceil(size[0] / BLOCK_MEMBERS), math.ceil(size[1] / (MAX_PANEL_BYTES // 4)))
    n_samples = max(1, math.ceil(samples.count() / BLOCK_SAMPLES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    left = samples.select(F.col(id_col).alias("id"), "sequence", block(id_col, n_samples).alias("s"), every(n_panel).alias("p"))
    right = panel.select("ref_id", "member", block("ref_id", n_panel).alias("p"), every(n_samples).alias("s"))
    tasks = min(n_samples * n_panel, MAX_BLOCK_TASKS)  # named, or tasks of few bytes would be joined into one

    def score(own: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("ref_id")
        ids, refs = members["ref_id"].to_pylist(), members["member"].to_pylist()
        texts = own["sequence"].to_pylist()
        if best_only:
            found = [[m] if m else [] for m in best_of_many(texts, refs)]
        else:
            found = [list(enumerate(d or [])) for d in distance_matrix(texts, refs)]
        rows = [[{"ref_id": ids[j], "distance": d, "length": len(refs[j])} for j, d in f] for f in found]
        kind = pa.list_(pa.struct([("ref_id", pa.string()), ("distance", pa.int64()), ("length", pa.int64())]))
        return pa.table({"id": own["id"], "found": pa.array(rows, kind)})

    met = left.repartition(tasks, "s", "p").groupBy("s", "p").cogroup(right.repartition(tasks, "s", "p").groupBy("s", "p"))
    id_type = samples.schema[id_col].dataType.simpleString()
    found = met.applyInArrow(score, f"id {id_type}, found array<struct<ref_id:string,distance:bigint,length:bigint>>")
    found = found.groupBy("id").agg(F.flatten(F.collect_list("found")).alias("found"))
    n = F.length("sequence").cast("long")
    scores = F.sort_array(F.transform("found", lambda m: F.struct(
        pct_diff(m["distance"], F.greatest(n, m["length"])).alias("pct_diff"), m["ref_id"].alias("ref_id"),
        m["distance"].alias("distance"), F.greatest(n, m["length"]).alias("max_len"),
        pct_sim(m["distance"], F.greatest(n, m["length"])).alias("pct_sim"))))
    joined = samples.join(found.withColumnRenamed("id", id_col), id_col)
    return joined.withColumn("scores", F.slice(scores, 1, 1) if best_only else scores).drop("found")


def score_samples(samples: DataFrame, panel: DataFrame, method: str = "bitparallel") -> DataFrame:
    """Add ``scores`` to ``samples``, against a panel of any size; ``method="best"`` gives the best member alone."""
    try:
        members = collect_panel(panel)
    except PanelTooLarge:
        return score_in_blocks(samples, panel, method == "best")
    samples = spread(samples)
    return with_best_score(samples, members) if method == "best" else with_panel_scores(samples, members, method=method)


def with_weighted_costs(samples: DataFrame, members: PanelMembers, ins: int = 1, dele: int = 1,
                        sub: int = 1, seq_col: str = "sequence") -> DataFrame:
    """Add ``costs``: ``array<struct<ref_id, cost, max_len, weighted_pct>>`` in ``ref_id`` order.

    ``cost`` is the least total cost of turning the member into the sample;
    ``weighted_pct = 100 * cost / (max_len * largest cost)``.
    """
    for name, v in (("ins", ins), ("del", dele), ("sub", sub)):
        if int(v) != v or v < 1:
            raise ValueError(f"{name} must be a positive integer, got {v!r}")
    if len(members) == 0:
        return samples.withColumn("costs", F.array().cast(
            "array<struct<ref_id:string,cost:bigint,max_len:bigint,weighted_pct:double>>"))
    seq = F.col(seq_col)
    ids, lens = _member_arrays(members)
    seq_len = F.length(seq).cast("long")
    top = max(ins, dele, sub)
    scored = samples.withColumn("_cost", weighted_panel_costs(seq, members.sequences, ins, dele, sub))
    costs = F.transform(
        F.col("_cost"),
        lambda c, i: F.struct(
            ids[i].alias("ref_id"),
            c.alias("cost"),
            F.greatest(seq_len, lens[i]).alias("max_len"),
            F.when(F.greatest(seq_len, lens[i]) == 0, F.lit(0.0))
            .otherwise(F.lit(100.0) * c / (F.greatest(seq_len, lens[i]) * F.lit(top)))
            .alias("weighted_pct"),
        ),
    )
    return scored.withColumn("costs", costs).drop("_cost")


def best(scores: str = "scores", prefix: str = "") -> list[Column]:
    """Columns of the best element of a sorted score array."""
    b = F.get(F.col(scores), 0)
    return [b[f].alias(prefix + f) for f in ("ref_id", "distance", "max_len", "pct_diff", "pct_sim")]


def classify(scored: DataFrame, id_col: str = "sample_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per scored sample: its closest member and that pair's scores."""
    return scored.where(F.size("scores") > 0).select(
        F.col(id_col).alias("sample_id"), *best(), *keep)


def pairs(scored: DataFrame, id_col: str = "sample_id") -> DataFrame:
    """One row per (sample, member) pair."""
    return scored.select(F.col(id_col).alias("sample_id"), F.explode("scores").alias("_s")).select(
        "sample_id", "_s.ref_id", "_s.distance", "_s.max_len", "_s.pct_diff", "_s.pct_sim")


def top_matches(scored: DataFrame, k: int = 3, id_col: str = "sample_id") -> DataFrame:
    """The ``k`` closest members of each sample, ranked from 1."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return scored.select(
        F.col(id_col).alias("sample_id"),
        F.posexplode(F.slice("scores", 1, k)).alias("_pos", "_s"),
    ).select("sample_id", (F.col("_pos") + 1).cast("int").alias("rank"),
             "_s.ref_id", "_s.distance", "_s.pct_diff")


def closest_sample(pair_rows: DataFrame) -> DataFrame:
    """For each member, the sample with the lowest ``pct_diff`` (ties: smaller id).

    ``min`` over a struct combines partially in every map task, so only one
    row per member and task crosses the shuffle.
    """
    agg = pair_rows.groupBy("ref_id").agg(
        F.min(F.struct("pct_diff", "sample_id", "distance", "max_len", "pct_sim")).alias("_b"))
    return agg.select("ref_id", "_b.sample_id", "_b.distance", "_b.max_len", "_b.pct_diff", "_b.pct_sim")


def top_samples(pair_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` closest samples of each member, ranked from 1.

    A ranking window with a limit plans as a partial ``WindowGroupLimit``
    before the shuffle, so each task sends at most ``k`` rows per member.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("ref_id").orderBy("pct_diff", "sample_id")
    return (pair_rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("ref_id", F.col("rank").cast("int").alias("rank"), "sample_id", "distance", "pct_diff"))


def strain_calls(scored: DataFrame, panel: DataFrame, id_col: str = "sample_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Best member, its label and collection date, runner-up and margin.

    ``margin`` is the runner-up's ``pct_diff`` minus the winner's; it and
    ``runner_up_id`` are null for a one-member panel.  The panel metadata is
    joined by broadcast if it is small.
    """
    runner = F.get(F.col("scores"), 1)
    calls = scored.where(F.size("scores") > 0).select(
        F.col(id_col).alias("sample_id"),
        F.get(F.col("scores"), 0).alias("_b"),
        runner.alias("_r"),
        *keep,
    )
    meta = broadcast_if_small(
        panel.select(F.col("ref_id").alias("_ref"), "label", F.col("collected_on").alias("ref_collected_on")))
    margin = F.col("_r.pct_diff") - F.col("_b.pct_diff")
    return calls.join(meta, F.col("_b.ref_id") == F.col("_ref"), "left").select(
        "sample_id",
        F.col("_b.ref_id").alias("ref_id"),
        F.col("_b.distance").alias("distance"),
        F.col("_b.pct_diff").alias("pct_diff"),
        "label",
        "ref_collected_on",
        F.col("_r.ref_id").alias("runner_up_id"),
        margin.alias("margin"),
        F.coalesce(margin == 0, F.lit(False)).alias("is_tie"),
        *keep,
    )


def classify_within(scored: DataFrame, max_distance: int, id_col: str = "sample_id") -> DataFrame:
    """Best member among those within ``max_distance`` edits, else nulls."""
    within = F.filter(F.col("scores"), lambda s: s["distance"] <= F.lit(max_distance))
    b = F.get(within, 0)
    return scored.where(F.col("scores").isNotNull()).select(
        F.col(id_col).alias("sample_id"), b["ref_id"].alias("ref_id"),
        b["distance"].alias("distance"), b["pct_diff"].alias("pct_diff"))


def recombinants(samples: DataFrame, members: PanelMembers) -> DataFrame:
    """Samples of which no single member is the closest, ties included, in both halves.

    The first half is the first ``floor(length / 2)`` characters, of samples
    and members alike; each half is scored against the same half of every
    member.
    """
    halves = samples.select(
        "sample_id", F.expr("left(sequence, length(sequence) div 2)").alias("_first"),
        F.expr("substring(sequence, length(sequence) div 2 + 1)").alias("_second"))
    cut = [(s[:len(s) // 2], s[len(s) // 2:]) for s in members.sequences]
    scored = halves
    for i, name in enumerate(("first", "second")):
        half = PanelMembers(members.ids, tuple(c[i] for c in cut))
        scored = with_panel_scores(scored, half, seq_col=f"_{name}", out=name)

    def closest(scores: str) -> Column:
        lowest = lambda all_: F.filter(all_, lambda s: s["pct_diff"] == F.get(all_, F.lit(0))["pct_diff"])
        # As the one element of an array, the scores are made once and not anew for every member.
        return F.transform(F.flatten(F.transform(F.array(scores), lowest)), lambda s: s["ref_id"])

    return scored.where((F.size("first") > 0) & ~F.arrays_overlap(closest("first"), closest("second"))).select(
        "sample_id",
        F.get("first", F.lit(0))["ref_id"].alias("first_ref_id"),
        F.get("first", F.lit(0))["pct_diff"].alias("first_pct_diff"),
        F.get("second", F.lit(0))["ref_id"].alias("second_ref_id"),
        F.get("second", F.lit(0))["pct_diff"].alias("second_pct_diff"))


def approx_best(samples: DataFrame, members: PanelMembers, slack: float = 1.0,
                id_col: str = "sample_id", seq_col: str = "sequence") -> DataFrame:
    """One row per sample with a member whose ``pct_diff`` is within ``slack`` of the best.

    ``pct_diff`` is the exact score of the chosen pair.
    """
    if len(members) == 0:
        return samples.limit(0).select(F.col(id_col).alias("sample_id"), F.lit(None).cast("string").alias("ref_id"),
                                       F.lit(None).cast("double").alias("pct_diff"))
    ids, lens = _member_arrays(members)
    found = samples.withColumn("_m", best_panel_match(seq_col, members.sequences, slack))
    found = found.where(F.col("_m").isNotNull())
    n = F.greatest(F.length(seq_col).cast("long"), lens[F.col("_m.member")])
    return found.select(F.col(id_col).alias("sample_id"), ids[F.col("_m.member")].alias("ref_id"),
                        pct_diff(F.col("_m.distance"), n).alias("pct_diff"))
