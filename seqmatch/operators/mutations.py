"""Edits that samples carry against panel members, and what groups of samples have in common.

A sample is aligned with its member by a cheapest list of single-character
edits.  Several lists can be equally cheap; the one taken here is fixed, so the
same difference always counts as the same edit.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqmatch.functions.scoring import edit_distance
from seqmatch.operators.panel import PanelMembers, broadcast_if_small

EDIT_TYPE = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("insert_no", T.IntegerType()),
    T.StructField("ref_base", T.StringType()),
    T.StructField("sample_base", T.StringType()),
])
EDIT_ARROW = pa.list_(pa.struct([
    ("position", pa.int32()), ("insert_no", pa.int32()), ("ref_base", pa.string()), ("sample_base", pa.string())]))

BASES = ("A", "C", "G", "T", "U")  # letters that name one base


def edits(ref: str, sample: str) -> list[tuple[int, int, str, str]]:
    """Cheapest edits from ``ref`` to ``sample``: ``(position, insert_no, ref_base, sample_base)``.

    Walking back from both last characters, each step is the first of these
    that stays cheapest: pair the characters, delete the reference's, insert
    the sample's.  Positions count reference characters from 1.  An insertion
    takes the position before it and is numbered there from 1; other edits
    have ``insert_no`` 0.
    """
    # One bit per reference character and column: whether pairing there is too dear, and whether deleting is cheapest.
    everything = (1 << len(ref)) - 1
    places: dict[str, int] = {}
    for i, base in enumerate(ref):
        places[base] = places.get(base, 0) | 1 << i
    up, down = everything, 0  # where the distance rises or falls from one reference character to the next
    unpaired, deleted = [], []
    for base in sample:
        same = places.get(base, 0)
        level = ((((same & up) + up) ^ up) | same | down) & everything  # equal to the cell diagonally before
        right = (down | everything ^ (level | up)) << 1 | 1
        left = (level & up) << 1
        up, down = (left | everything ^ (everything & (level | right))) & everything, level & right
        unpaired.append(level & ~same)
        deleted.append(up)

    found = []
    i, j = len(ref), len(sample)
    while i or j:
        if i and j and not unpaired[j - 1] >> (i - 1) & 1:
            i, j = i - 1, j - 1
            if ref[i] != sample[j]:
                found.append((i + 1, 0, ref[i], sample[j]))
        elif i and (not j or deleted[j - 1] >> (i - 1) & 1):
            i -= 1
            found.append((i + 1, 0, ref[i], "-"))
        else:
            last = j
            while j and (not i or unpaired[j - 1] >> (i - 1) & 1 and not deleted[j - 1] >> (i - 1) & 1):
                j -= 1
            found.extend((i, k - j, "-", sample[k - 1]) for k in range(last, j, -1))
    return found[::-1]


def _edit_rows(refs: list[str], sequences: list[str]) -> pa.Array:
    names = EDIT_TYPE.names
    return pa.array([None if r is None or s is None else [dict(zip(names, e)) for e in edits(r, s)]
                     for r, s in zip(refs, sequences)], type=EDIT_ARROW)


@F.arrow_udf(T.ArrayType(EDIT_TYPE))
def edits_between(ref: pa.Array, sequence: pa.Array) -> pa.Array:
    """Column form of :func:`edits`; null where either side is null."""
    return _edit_rows(ref.to_pylist(), sequence.to_pylist())


def with_edits(matches: DataFrame, members: PanelMembers) -> DataFrame:
    """Add ``edits``, an array, to rows of ``ref_id`` and the sample's ``sequence``."""
    refs = dict(zip(members.ids, members.sequences))

    @F.arrow_udf(T.ArrayType(EDIT_TYPE))
    def listed(ref_ids: pa.Array, sequences: pa.Array) -> pa.Array:
        return _edit_rows([refs[r] for r in ref_ids.to_pylist()], sequences.to_pylist())

    return matches.withColumn("edits", listed("ref_id", "sequence"))


def group_mutations(edited: DataFrame) -> DataFrame:
    """How many samples of each member's group carry each edit, and their share of the group.

    Counts combine before the shuffle, so a task sends each edit once.
    """
    sizes = edited.groupBy("ref_id").agg(F.count(F.lit(1)).alias("_group"))
    counts = edited.select("ref_id", F.inline("edits")).groupBy("ref_id", *EDIT_TYPE.names).agg(
        F.count(F.lit(1)).alias("n_samples"))
    # One row per panel member, and the panel's size was checked when it was collected.
    return counts.join(F.broadcast(sizes), "ref_id").withColumn(
        "share", F.col("n_samples") / F.col("_group")).drop("_group")


def with_paired_span(edited: DataFrame, ref_length: Column | str) -> DataFrame:
    """Add ``first`` and ``last``, the outermost reference positions that the sample has a character for.

    What is deleted outside them is a missing end.  Without any such position,
    ``last`` is less than ``first``.
    """
    deleted = F.transform(F.filter("edits", lambda e: e["sample_base"] == "-"), lambda e: e["position"])
    rows = edited.withColumn("_deleted", deleted).withColumn("_n", F.size("_deleted")).withColumn(
        "_length", F.col(ref_length) if isinstance(ref_length, str) else ref_length)
    # Deleted positions ascend, so those of a missing end are numbered without a gap from that end.
    head = F.size(F.filter("_deleted", lambda p, i: p == i + 1))
    tail = F.size(F.filter("_deleted", lambda p, i: F.col("_length") - p == F.col("_n") - 1 - i))
    return rows.withColumn("first", head + 1).withColumn("last", (F.col("_length") - tail).cast("int")).drop(
        "_deleted", "_n", "_length")


def certain_edits(edited: DataFrame, ref_length: Column | str) -> DataFrame:
    """``edited`` with only those ``edits`` that name a base or lie between the sample's ends.

    Unreadable letters and missing ends tell nothing about a sample.
    """
    certain = F.filter("edits", lambda e: e["sample_base"].isin(*BASES) | (
        (e["sample_base"] == "-") & e["position"].between(F.col("first"), F.col("last"))))
    return with_paired_span(edited, ref_length).withColumn("edits", certain).drop("first", "last")


def emerging(edited: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Edits that at least ``min_share`` of a month's samples carry, with the month each took hold.

    ``edited`` has a ``month`` and the ``edits`` of every sample against one reference.
    """
    months = edited.groupBy("month").agg(F.count(F.lit(1)).alias("_all")).withColumn(
        "_latest", F.col("month") == F.max("month").over(Window.partitionBy()))  # one row per month
    counts = edited.select("month", F.inline("edits")).groupBy("month", *EDIT_TYPE.names).agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.join(months, "month").withColumn("share", F.col("_n") / F.col("_all"))
    return shares.groupBy(*EDIT_TYPE.names).agg(
        F.min("month").alias("first_month"),
        F.min(F.when(F.col("share") >= min_share, F.col("month"))).alias("common_month"),
        F.max("share").alias("peak_share"),
        F.coalesce(F.max(F.when(F.col("_latest"), F.col("share"))), F.lit(0.0)).alias("last_share"),
    ).where("common_month is not null")


def consensus(edited: DataFrame, panel: DataFrame) -> DataFrame:
    """One sequence per member's group, by vote of its samples: ``ref_id, consensus, n_samples, distance``.

    ``edited`` has each sample's ``ref_id`` and ``edits``.  At every position
    of the member a sample votes for its base there or for a deletion; other
    letters and missing ends don't vote.  Most votes win, ties go to the
    member's own letter, then to the smaller one, and without votes the
    member's letter stays.  Characters that more than half of the group insert
    are kept.  ``distance`` is that of the consensus to the member.

    Votes are counted as edits and ends, which combine before the shuffle, so
    no sample's sequence is moved.
    """
    refs = broadcast_if_small(panel.select("ref_id", F.length("sequence").alias("_length")))
    spans = with_paired_span(edited.join(refs, "ref_id"), "_length")
    sizes = edited.groupBy("ref_id").agg(F.count(F.lit(1)).alias("n_samples"))
    members = panel.select("ref_id", "sequence").join(sizes, "ref_id")

    # How many samples reach a position: those that began before it less those that ended.
    ends = spans.where("first <= last").select("ref_id", F.inline(F.array(
        F.struct(F.col("first").alias("position"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("position"), F.lit(-1).alias("step")))))
    ends = ends.groupBy("ref_id", "position").agg(F.sum("step").alias("step"))
    counts = spans.select("ref_id", "first", "last", F.inline("edits")).where(
        "insert_no > 0 or sample_base <> '-' or position between first and last"
    ).groupBy("ref_id", "position", "insert_no", "sample_base").agg(F.count(F.lit(1)).alias("n"))
    votes = counts.groupBy("ref_id", "position", "insert_no").agg(
        F.sum("n").alias("changed"), F.collect_list(F.struct("n", F.lit(False).alias("own"), F.col("sample_base").alias("base"))).alias("votes"))

    def winner(ballots: Column) -> Column:
        """Base with most votes; null if none of ``(n, own, base)`` counts."""
        valid = F.filter(ballots, lambda v: v["base"].isin(*BASES, "-") & (v["n"] > 0))
        return F.get(F.array_sort(F.transform(valid, lambda v: F.struct(
            (-v["n"]).alias("n"), (~v["own"]).alias("other"), v["base"].alias("base")))), F.lit(0))["base"]

    places = members.select("ref_id", F.posexplode(F.split("sequence", "")).alias("position", "own")).where("own <> ''")
    places = places.withColumn("position", F.col("position") + 1)
    reach = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("ref_id").orderBy("position"))
    places = places.join(ends, ["ref_id", "position"], "left").withColumn("reach", reach).join(
        votes.where("insert_no = 0").drop("insert_no"), ["ref_id", "position"], "left")
    unchanged = F.struct((F.col("reach") - F.coalesce("changed", F.lit(0))).alias("n"), F.lit(True).alias("own"),
                         F.col("own").alias("base"))
    kept = places.select("ref_id", "position", F.lit(0).alias("insert_no"), F.coalesce(
        winner(F.concat(F.array(unchanged), F.coalesce("votes", F.array()))), "own").alias("base"))
    inserted = votes.where("insert_no > 0").join(sizes, "ref_id").where("2 * changed > n_samples").select(
        "ref_id", "position", "insert_no", F.coalesce(winner(F.col("votes")), F.lit("N")).alias("base"))
    letters = F.transform(F.sort_array(F.collect_list(F.struct("position", "insert_no", "base"))), lambda p: p["base"])
    built = kept.union(inserted).groupBy("ref_id").agg(F.replace(F.array_join(letters, ""), F.lit("-"), F.lit("")).alias("consensus"))
    return members.join(built, "ref_id").select(
        "ref_id", "consensus", "n_samples", edit_distance("consensus", "sequence").alias("distance"))
