"""The known gene inside samples that carry more than it, or less."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmatch.functions.scoring import nearest_panel_part
from seqmatch.operators.mutations import certain_edits, edits_between
from seqmatch.operators.panel import PanelMembers, broadcast_if_small


def trim_to_gene(samples: DataFrame, members: PanelMembers, keep: tuple[str, ...] = ()) -> DataFrame:
    """The part of each sample that is nearest to one whole panel member.

    ``distance`` is that of the part ``trimmed`` to the member, ``pct_diff``
    its share of the member's length, and ``start_pos`` its place in the
    sample, from 1.  Bases around the gene cost nothing.  Null and empty
    sequences, and an empty panel, give no row.
    """
    ids = F.array(*[F.lit(i) for i in members.ids]).cast("array<string>")
    lengths = F.array(*[F.lit(n) for n in members.lengths]).cast("array<int>")
    found = samples.withColumn("_p", nearest_panel_part("sequence", members.sequences)).where("_p is not null")
    member = F.col("_p.member")
    return found.select(
        "sample_id", F.get(ids, member).alias("ref_id"), F.col("_p.distance").alias("distance"),
        (F.lit(100.0) * F.col("_p.distance") / F.get(lengths, member)).alias("pct_diff"),
        (F.col("_p.start") + 1).alias("start_pos"),
        F.substring("sequence", F.col("_p.start") + 1, F.col("_p.length")).alias("trimmed"), *keep)


def explain_novel(trimmed: DataFrame, panel: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Add to rows of :func:`trim_to_gene` what makes their samples look novel.

    ``true_pct_diff`` leaves out unreadable letters and missing ends.
    ``reason`` is ``extra_ends`` if the gene inside is within ``threshold``
    percent of its member, else ``incomplete`` if it is without those, else
    ``divergent``.
    """
    refs = broadcast_if_small(panel.select("ref_id", F.col("sequence").alias("_ref")))
    edited = trimmed.join(refs, "ref_id").withColumn("edits", edits_between("_ref", "trimmed"))
    length = F.length("_ref")
    counted = certain_edits(edited, length).withColumn("true_pct_diff", F.lit(100.0) * F.size("edits") / length)
    reason = (F.when(F.col("pct_diff") <= threshold, "extra_ends")
              .when(F.col("true_pct_diff") <= threshold, "incomplete").otherwise("divergent"))
    return counted.withColumn("reason", reason).drop("edits", "_ref")
