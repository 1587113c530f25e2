"""The reference panel: small, static, known sequences with their metadata.

Every matching job scores samples against the panel.  The panel is tiny next
to the samples (tens of members), so it is sent whole to every task rather
than joined through a shuffle.  :func:`collect_panel` checks the size before
anything is collected.  A panel past the limit meets the samples in blocks
instead (see :func:`seqmatch.operators.matching.score_in_blocks`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmatch.functions.scoring import edit_distance, max_len, pct_diff, pct_sim
from seqmatch.sources.files import file_stem, strip_whitespace

PANEL_COLUMNS = ["ref_id", "sequence", "length", "label", "collected_on", "added_on", "accession"]

# Upper bounds for a panel that is shipped whole to every task.
MAX_PANEL_MEMBERS = 10_000
MAX_PANEL_BYTES = 64 * 1024 * 1024


class PanelError(ValueError):
    """The panel breaks a rule every matching job relies on."""


class PanelTooLarge(PanelError):
    """The panel can't be shipped whole to every task."""


def panel_from_files(ref_files: DataFrame, ref_meta: DataFrame) -> DataFrame:
    """Panel rows from reference files (``file_path, content``) and metadata.

    The sequence is everything after the first line when that line is a
    ``>`` header, else the whole file, with all whitespace removed and
    upper-cased.  Metadata joins on the exact ``ref_id``; a file without
    metadata keeps null metadata, metadata without a file gives no row.
    """
    content = F.col("content")
    after_header = F.when(
        F.startswith(content, F.lit(">")),
        F.when(F.instr(content, "\n") > 0, F.substring(content, F.instr(content, "\n") + 1, F.length(content)))
        .otherwise(F.lit("")),
    ).otherwise(content)
    seqs = ref_files.select(
        file_stem("file_path").alias("ref_id"),
        F.upper(strip_whitespace(after_header)).alias("sequence"),
    )
    meta = ref_meta.select("ref_id", "label", "collected_on", "added_on", "accession")
    return (seqs.join(meta, "ref_id", "left")
            .select("ref_id", "sequence", F.length("sequence").cast("long").alias("length"),
                    "label", "collected_on", "added_on", "accession"))


def validate_panel(panel: DataFrame) -> DataFrame:
    """Fail when a ``ref_id`` occurs twice or a sequence is empty; returns ``panel``."""
    bad = panel.groupBy("ref_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.length("sequence")).alias("shortest")
    ).where((F.col("n") > 1) | F.col("shortest").isNull() | (F.col("shortest") == 0))
    problems = bad.limit(5).collect()
    if problems:
        raise PanelError(
            "panel members must have unique ids and non-empty sequences: "
            + ", ".join(f"{r['ref_id']} (copies={r['n']}, length={r['shortest']})" for r in problems)
        )
    return panel


@dataclass(frozen=True)
class PanelMembers:
    """Panel ids and sequences in ``ref_id`` order, held for shipping to tasks."""

    ids: tuple[str, ...]
    sequences: tuple[str, ...]

    @property
    def lengths(self) -> tuple[int, ...]:
        return tuple(len(s) for s in self.sequences)

    def __len__(self) -> int:
        return len(self.ids)


def collect_panel(panel: DataFrame, max_members: int | None = None, max_bytes: int | None = None) -> PanelMembers:
    """Bring a size-checked panel to the driver, ordered by ``ref_id``.

    Only two numbers are fetched first; the members themselves are collected
    only when both lie within the limits, by default :data:`MAX_PANEL_MEMBERS`
    and :data:`MAX_PANEL_BYTES`.  Members with a null sequence are
    left out, as they can never match.
    """
    max_members, max_bytes = max_members or MAX_PANEL_MEMBERS, max_bytes or MAX_PANEL_BYTES
    members = panel.select("ref_id", "sequence").where(F.col("sequence").isNotNull())
    size = members.agg(F.count(F.lit(1)).alias("n"),
                       F.coalesce(F.sum(F.octet_length("sequence")), F.lit(0)).alias("bytes")).first()
    if size["n"] > max_members or size["bytes"] > max_bytes:
        raise PanelTooLarge(
            f"panel of {size['n']} members and {size['bytes']} bytes exceeds the broadcast limit "
            f"({max_members} members, {max_bytes} bytes)"
        )
    rows = sorted(members.collect(), key=lambda r: r["ref_id"])
    return PanelMembers(tuple(r["ref_id"] for r in rows), tuple(r["sequence"] for r in rows))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table`` marked for a broadcast join if it has no more rows than a panel that is shipped whole."""
    return F.broadcast(table) if table.count() <= MAX_PANEL_MEMBERS else table


def select_members(panel: DataFrame, ids: Iterable[str]) -> DataFrame:
    """Panel rows whose ``ref_id`` equals one of ``ids`` exactly."""
    wanted = sorted({str(i) for i in ids})
    return panel.where(F.col("ref_id").isin(wanted)) if wanted else panel.limit(0)


def _scored(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.withColumn("distance", edit_distance(F.col(a), F.col(b))) \
             .withColumn("max_len", max_len(F.col(a), F.col(b)))


def self_test(panel: DataFrame) -> DataFrame:
    """Each member scored against itself; ``passed`` when the distance is 0."""
    pairs = panel.select("ref_id", F.col("sequence").alias("_a"), F.col("sequence").alias("_b"))
    scored = _scored(pairs, "_a", "_b")
    return scored.select(
        "ref_id", "distance", "max_len",
        pct_diff("distance", "max_len").alias("pct_diff"),
        pct_sim("distance", "max_len").alias("pct_sim"),
        (F.col("distance") == 0).alias("passed"),
    )


def divergence(panel: DataFrame) -> DataFrame:
    """Scores for every unordered pair of distinct members, ``ref_a < ref_b``.

    The panel's size is checked first; one side is then broadcast and the
    pairs are formed by a nested-loop join without a shuffle.
    """
    collect_panel(panel)  # size check: the panel is broadcast below
    a = panel.select(F.col("ref_id").alias("ref_a"), F.col("sequence").alias("_a"))
    b = panel.select(F.col("ref_id").alias("ref_b"), F.col("sequence").alias("_b"))
    pairs = a.join(F.broadcast(b), F.col("ref_a") < F.col("ref_b"))
    scored = _scored(pairs, "_a", "_b")
    return scored.select(
        "ref_a", "ref_b", "distance", "max_len",
        pct_diff("distance", "max_len").alias("pct_diff"),
        pct_sim("distance", "max_len").alias("pct_sim"),
    )


def nearest_neighbour(panel: DataFrame) -> DataFrame:
    """For each member, the other member with the lowest ``pct_diff`` (ties: smaller id)."""
    div = divergence(panel)
    both = div.select("distance", "pct_diff", F.explode(F.array(
        F.struct(F.col("ref_a").alias("ref_id"), F.col("ref_b").alias("neighbour_id")),
        F.struct(F.col("ref_b").alias("ref_id"), F.col("ref_a").alias("neighbour_id")))).alias("_p")
    ).select("_p.*", "distance", "pct_diff")
    best = both.groupBy("ref_id").agg(
        F.min(F.struct("pct_diff", "neighbour_id", "distance")).alias("_b"))
    return best.select("ref_id", "_b.neighbour_id", "_b.distance", "_b.pct_diff")
