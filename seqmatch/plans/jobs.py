"""Batch jobs over the sequence-matching tables.

Each job takes a session and the directory holding the input tables, and
returns a DataFrame.  Jobs that keep a table (staging, panel, matches, calls,
quarantine) write it under a fresh folder of the session's checkpoint
directory and return it read back from there, which also cuts the lineage:
a lost executor later recomputes from the written table, not from raw files.

Sample scoring is the expensive step (CPU, not bytes).  Every job that scores
stages the samples to Parquet first, counts them (a metadata read), spreads
them over enough tasks, and scores each sample against the broadcast panel in
one pass.  Everything read off the scores is per-row work without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqmatch.functions.dates import utc_date
from seqmatch.functions.scoring import register_functions
from seqmatch.operators import genes, matching, mutations, panel as panel_ops
from seqmatch.operators import similarity
from seqmatch.operators.model import NearestReference, NearestReferenceModel
from seqmatch.operators.quality import (assemble_lines, current_metadata, metadata_orphans as _orphans,
                                        multi_record_files as _multi, quarantine, redeliveries)
from seqmatch.plans.workspace import Workspace
from seqmatch.sources import records as record_src
from seqmatch.sources.groups import read_group_folders, write_group_folders
from seqmatch.sources.files import id_stem, lines_from_files, records_from_files
from seqmatch.sources.staging import (merge_deliveries, read_staged, sequence_flags, stage_samples,
                                      staged_records, write_staged, write_staging)

# Ids of the two dated references the panel is built around: the early one
# (collected 2020-02-01) and the late one (collected 2023-02-15).
DEFAULT_MEMBER_IDS = ("EarlyRef_ZQ900101", "LateRef_ZQ900249")

# ---------------------------------------------------------------------------
# Shared steps


def _panel(ws: Workspace) -> DataFrame:
    panel = panel_ops.panel_from_files(ws.read("ref_files"), ws.read("ref_meta"))
    return panel_ops.validate_panel(panel)


def _staged_table(ws: Workspace, extra: Iterable[str] = ()) -> DataFrame:
    """Stage current sample files (with ``extra`` delivery columns) and read them back."""
    extra = list(extra)
    staged = stage_samples(ws.read("sample_files"), extra)
    path = ws.table("staged_ext" if extra else "staged")
    if extra:
        staged.write.mode("errorifexists").parquet(path)
        return ws.spark.read.parquet(path)
    write_staged(staged, path)
    return read_staged(ws.spark, path)


def _valid_samples(ws: Workspace, extra: Iterable[str] = (), staged: DataFrame | None = None) -> DataFrame:
    staged = _staged_table(ws, extra) if staged is None else staged
    return staged.where("valid").withColumnRenamed("seq_id", "sample_id")


def _scored(ws: Workspace, extra: Iterable[str] = (), panel: DataFrame | None = None,
            method: str = "bitparallel", staged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid samples with their sorted panel scores, or by ``method="best"`` the best alone, and the panel."""
    panel = _panel(ws) if panel is None else panel
    samples = _valid_samples(ws, extra, staged).select("sample_id", "sequence", "arrived_at", *extra)
    scored = matching.score_samples(samples, panel, method)
    return scored.drop("sequence"), panel


def _matches(ws: Workspace, extra: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The closest member of every valid sample, and the panel."""
    scored, panel = _scored(ws, extra, method="best")
    return matching.classify(scored, keep=("arrived_at", *extra)), panel


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# Panel


def reference_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated panel, built from the reference files and their metadata."""
    return _panel(Workspace(spark, tables_dir, "reference-panel"))


def valid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staged samples (``sample_id, sequence, ...``), staged to Parquet first."""
    return _valid_samples(Workspace(spark, tables_dir, "valid-samples"))


def load_reference_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel table: one row per reference file, with its metadata."""
    ws = Workspace(spark, tables_dir, "panel")
    return _write_read(_panel(ws), ws.table("panel"))


def select_panel_members(spark: SparkSession, tables_dir: str,
                         ids: Iterable[str] = DEFAULT_MEMBER_IDS) -> DataFrame:
    """Panel rows for the given reference ids (exact, case-sensitive)."""
    ws = Workspace(spark, tables_dir, "members")
    return panel_ops.select_members(_panel(ws), ids)


def panel_self_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member against itself: distance 0 and 100 % similar."""
    return panel_ops.self_test(_panel(Workspace(spark, tables_dir, "self-test")))


def panel_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every unordered pair of panel members."""
    return panel_ops.divergence(_panel(Workspace(spark, tables_dir, "divergence")))


def panel_nearest_neighbour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each member, the closest other member."""
    return panel_ops.nearest_neighbour(_panel(Workspace(spark, tables_dir, "neighbour")))


# ---------------------------------------------------------------------------
# Files and staging


def sequence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file parsed into records (repeats repeat)."""
    ws = Workspace(spark, tables_dir, "records")
    return records_from_files(ws.read("sample_files", ["file_path", "content"]))


def sequence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line view of every delivered file."""
    ws = Workspace(spark, tables_dir, "lines")
    return lines_from_files(ws.read("sample_files", ["file_path", "content"]))


def stage_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the current files as one Parquet row per sample id."""
    return _staged_table(Workspace(spark, tables_dir, "stage"))


DEFAULT_CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def merge_new_arrivals(spark: SparkSession, tables_dir: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Stage deliveries before ``cutoff``, then upsert the rest into the same table."""
    ws = Workspace(spark, tables_dir, "merge")
    deliveries = ws.read("sample_files", ["file_path", "arrived_at", "content"])
    path = ws.table("staged")
    write_staging(deliveries.where(F.col("arrived_at") < F.lit(cutoff)), path)
    merge_deliveries(spark, path, deliveries.where(F.col("arrived_at") >= F.lit(cutoff)))
    return read_staged(spark, path)


def read_staged_by_ids(spark: SparkSession, tables_dir: str, ids: Iterable[str] | None = None,
                       path: str | None = None) -> DataFrame:
    """Staged samples read back from the staging table, optionally only ``ids``.

    ``path`` names an existing table; without it, the samples are staged first.
    """
    if path is None:
        ws = Workspace(spark, tables_dir, "read-staged")
        path = ws.table("staged")
        write_staged(stage_samples(ws.read("sample_files")), path)
    return read_staged(spark, path, ids)


def validate_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: empty current files and staged records that cannot be matched."""
    ws = Workspace(spark, tables_dir, "validate")
    deliveries = ws.read("sample_files")
    return _write_read(quarantine(deliveries, stage_samples(deliveries)), ws.table("quarantine"))


def multi_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files holding two or more records, with their ids in file order."""
    ws = Workspace(spark, tables_dir, "multi")
    return _multi(ws.read("sample_files"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, with their number of distinct versions."""
    return redeliveries(Workspace(spark, tables_dir, "redelivered").read("sample_files"))


def assemble_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived line-per-row samples joined back into whole sequences."""
    return assemble_lines(Workspace(spark, tables_dir, "assemble").read("staged_lines"))


def distinct_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct valid sequence, with its smallest sample id and count."""
    ws = Workspace(spark, tables_dir, "distinct")
    samples = _valid_samples(ws)
    # Grouping on the SHA-256 digest shuffles 64 characters per sample
    # instead of the whole sequence; partial aggregation runs map-side.
    return samples.groupBy(F.sha2("sequence", 256).alias("_digest")).agg(
        F.min("sample_id").alias("rep_sample_id"),
        F.count(F.lit(1)).alias("n_samples"),
        F.first("length").alias("length"),
    ).select("rep_sample_id", "n_samples", "length")


def approx_distinct_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid sequences per site (HyperLogLog++, 1 % error)."""
    ws = Workspace(spark, tables_dir, "approx-distinct")
    samples = _valid_samples(ws, ("site_code",))
    return samples.groupBy("site_code").agg(
        F.approx_count_distinct("sequence", 0.01).cast("long").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_samples"))


# ---------------------------------------------------------------------------
# Metadata


def sample_metadata_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest metadata per sample with a grouping key for its location."""
    return current_metadata(Workspace(spark, tables_dir, "meta").read("sample_meta"))


def metadata_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample ids delivered without metadata, and metadata without a delivered file."""
    ws = Workspace(spark, tables_dir, "orphans")
    return _orphans(ws.read("sample_files"), ws.read("sample_meta"))


# ---------------------------------------------------------------------------
# Scoring and classification


def pair_scores(spark: SparkSession, tables_dir: str, method: str = "bitparallel") -> DataFrame:
    """Every valid sample against every panel member."""
    scored, _ = _scored(Workspace(spark, tables_dir, "pairs"), method=method)
    return matching.pairs(scored)


def sql_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair scores through the SQL functions ``edit_distance``, ``pct_diff`` and ``pct_sim``."""
    ws = Workspace(spark, tables_dir, "sql-pairs")
    register_functions(spark)
    panel = _panel(ws)
    panel_ops.collect_panel(panel)  # size check before the panel is broadcast
    matching.spread(_valid_samples(ws)).createOrReplaceTempView("valid_samples")
    panel.createOrReplaceTempView("panel")
    return spark.sql(SQL_PAIR_SCORES)


# Pair scores in SQL, over the views ``valid_samples`` and ``panel``.
SQL_PAIR_SCORES = """
SELECT sample_id, ref_id, distance, max_len,
       pct_diff(distance, max_len) AS pct_diff,
       pct_sim(distance, max_len) AS pct_sim
FROM (
  SELECT /*+ BROADCAST(p) */ s.sample_id, p.ref_id,
         edit_distance(s.sequence, p.sequence) AS distance,
         CAST(greatest(length(s.sequence), length(p.sequence)) AS BIGINT) AS max_len
  FROM valid_samples s JOIN panel p ON TRUE
)
"""


def weighted_pair_scores(spark: SparkSession, tables_dir: str, ins: int = 1, dele: int = 1,
                         sub: int = 1) -> DataFrame:
    """Pair scores with separate insertion, deletion and substitution costs."""
    ws = Workspace(spark, tables_dir, "weighted")
    panel = _panel(ws)
    members = panel_ops.collect_panel(panel)
    rows = matching.ROWS_PER_TASK if ins == dele == sub else 512  # unequal costs take longer
    samples = matching.spread(_valid_samples(ws).select("sample_id", "sequence"), rows_per_task=rows)
    costed = matching.with_weighted_costs(samples, members, ins, dele, sub)
    return costed.select("sample_id", F.explode("costs").alias("_c")).select(
        "sample_id", "_c.ref_id", "_c.cost", "_c.max_len", "_c.weighted_pct")


def classify_sample_files(spark: SparkSession, tables_dir: str, method: str = "best") -> DataFrame:
    """Flagship: the closest panel member of every valid sample, as the matches table.

    Invalid records go to a quarantine table beside it.
    """
    ws = Workspace(spark, tables_dir, "classify")
    staged = _staged_table(ws)
    quarantine(ws.read("sample_files", ["file_path", "arrived_at", "content"]), staged) \
        .write.parquet(ws.table("quarantine"))
    scored, _ = _scored(ws, method=method, staged=staged)
    matches = matching.classify(scored)
    return _write_read(matches, ws.table("matches"))


def strain_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early or late call of every valid sample, with the margin to the runner-up."""
    ws = Workspace(spark, tables_dir, "calls")
    scored, panel = _scored(ws)
    return _write_read(matching.strain_calls(scored, panel), ws.table("calls"))


def similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples grouped by their closest member."""
    matches, _ = _matches(Workspace(spark, tables_dir, "groups"))
    return _group_summary(matches, ["ref_id"])


def _group_summary(matches: DataFrame, keys: list[str]) -> DataFrame:
    return matches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("pct_diff").alias("min_pct_diff"),
        F.max("pct_diff").alias("max_pct_diff"),
        F.sum("distance").cast("long").alias("total_distance"))


def closest_sample_per_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each member, the closest valid sample."""
    scored, _ = _scored(Workspace(spark, tables_dir, "closest"))
    return matching.closest_sample(matching.pairs(scored))


def top_matches_per_sample(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k closest members of every sample."""
    scored, _ = _scored(Workspace(spark, tables_dir, "top-matches"))
    return matching.top_matches(scored, k)


def top_samples_per_reference(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k closest samples of every member."""
    scored, _ = _scored(Workspace(spark, tables_dir, "top-samples"))
    return matching.top_samples(matching.pairs(scored), k)


def distance_threshold_pairs(spark: SparkSession, tables_dir: str, max_distance: int = 30) -> DataFrame:
    """Pair scores with at most ``max_distance`` edits."""
    scored, _ = _scored(Workspace(spark, tables_dir, "threshold"))
    return matching.pairs(scored).where(F.col("distance") <= max_distance)


def classify_within_distance(spark: SparkSession, tables_dir: str, max_distance: int = 30) -> DataFrame:
    """Classification that reports no member when none is within ``max_distance``."""
    scored, _ = _scored(Workspace(spark, tables_dir, "within"))
    return matching.classify_within(scored, max_distance)


def classify_staged_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble archived line-per-row samples and classify the matchable ones."""
    ws = Workspace(spark, tables_dir, "archive")
    panel = _panel(ws)
    members = panel_ops.collect_panel(panel)
    assembled = _write_read(assemble_lines(ws.read("staged_lines")), ws.table("assembled"))
    seq = F.upper("sequence")
    flags = sequence_flags(seq)
    samples = assembled.select("seq_id", seq.alias("sequence"), "n_missing").where(flags[2])
    scored = matching.with_panel_scores(matching.spread(samples, "seq_id"), members)
    b = F.get(F.col("scores"), 0)
    return scored.where(F.size("scores") > 0).select(
        "seq_id", b["ref_id"].alias("ref_id"), b["distance"].alias("distance"),
        b["max_len"].alias("max_len"), b["pct_diff"].alias("pct_diff"), "n_missing")


def reclassify_after_panel_update(spark: SparkSession, tables_dir: str,
                                  as_of: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Samples whose closest member changes once members added on or after ``as_of`` join.

    One scoring pass against the full panel serves both panels: the old
    panel's winner is the first score whose member belongs to it.
    """
    ws = Workspace(spark, tables_dir, "reclassify")
    panel = _panel(ws)
    old_ids = [r["ref_id"] for r in panel.where(
        F.col("added_on").isNull() | (F.col("added_on") < F.lit(as_of))).select("ref_id").collect()]
    scored, _ = _scored(ws, panel=panel)
    old_set = F.array(*[F.lit(i) for i in sorted(old_ids)]).cast("array<string>")
    old_best = F.get(F.filter("scores", lambda s: F.array_contains(old_set, s["ref_id"])), 0)
    new_best = F.get(F.col("scores"), 0)
    out = scored.where(F.size("scores") > 0).select(
        "sample_id",
        old_best["ref_id"].alias("old_ref_id"), new_best["ref_id"].alias("new_ref_id"),
        old_best["pct_diff"].alias("old_pct_diff"), new_best["pct_diff"].alias("new_pct_diff"))
    return out.where(~F.col("old_ref_id").eqNullSafe(F.col("new_ref_id")))


def reference_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples won by each panel member, including members that win none."""
    matches, panel = _matches(Workspace(spark, tables_dir, "usage"))
    wins = matches.groupBy("ref_id").agg(F.count(F.lit(1)).alias("n_assigned"))
    # ``wins`` has at most one row per panel member, and every sample is in one of them.
    out = (panel.select("ref_id", "label").join(F.broadcast(wins), "ref_id", "left")
           .withColumn("_total", F.coalesce(F.sum("n_assigned").over(Window.partitionBy()), F.lit(0))))
    n = F.coalesce(F.col("n_assigned"), F.lit(0)).cast("long")
    return out.select("ref_id", "label", n.alias("n_assigned"),
                      F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(n / F.col("_total")).alias("share"))


def recombinant_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose first and second halves are closest to different panel members."""
    ws = Workspace(spark, tables_dir, "recombinants")
    members = panel_ops.collect_panel(_panel(ws))
    return matching.recombinants(matching.spread(_valid_samples(ws).select("sample_id", "sequence")), members)


def novel_sample_alerts(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Samples whose closest member is still more than ``threshold`` percent away."""
    matches, _ = _matches(Workspace(spark, tables_dir, "novel"), ("site_code",))
    return matches.where(F.col("pct_diff") > threshold).select(
        "sample_id", "ref_id", "pct_diff", "site_code", "arrived_at")


def group_mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edit that samples carry against their closest member, with its share of the member's group."""
    ws = Workspace(spark, tables_dir, "mutations")
    members = panel_ops.collect_panel(_panel(ws))
    samples = matching.spread(_valid_samples(ws).select("sample_id", "sequence"))
    matches = matching.classify(matching.with_panel_scores(samples, members), keep=("sequence",))
    edited = mutations.with_edits(matches.select("ref_id", "sequence"), members).select("ref_id", "edits")
    return mutations.group_mutations(_write_read(edited, ws.table("edits")))


def build_group_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence that each similarity group has in common, by vote of its samples.

    The sequences are also written as reference files, with the metadata of
    their members, in a folder that :func:`load_reference_panel` can read.
    """
    ws = Workspace(spark, tables_dir, "consensus")
    panel = _panel(ws)
    members = panel_ops.collect_panel(panel)
    samples = _valid_samples(ws).select("sample_id", "sequence")
    matches = matching.classify(matching.score_samples(samples, panel, "best"), keep=("sequence",))
    edited = mutations.with_edits(matches.select("ref_id", "sequence"), members).select("ref_id", "edits")
    built = _write_read(mutations.consensus(_write_read(edited, ws.table("edits")), panel), ws.table("consensus"))
    built.select(F.concat("ref_id", F.lit(".fasta")).alias("file_path"),
                 F.concat(F.lit(">"), F.col("ref_id"), F.lit(" consensus\n"), F.col("consensus"), F.lit("\n")).alias("content"),
                 F.current_timestamp().alias("modified_at")).write.parquet(ws.table("panel/ref_files.parquet"))
    ws.read("ref_meta").write.parquet(ws.table("panel/ref_meta.parquet"))
    return built


def trim_samples_to_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known gene inside every valid sample, without what lies around it."""
    ws = Workspace(spark, tables_dir, "trim")
    members = panel_ops.collect_panel(_panel(ws))
    return genes.trim_to_gene(matching.spread(_valid_samples(ws).select("sample_id", "sequence")), members)


def explain_novel_samples(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Why samples look novel: extra ends, unreadable or missing parts, or a truly different sequence."""
    ws = Workspace(spark, tables_dir, "explain-novel")
    panel = _panel(ws)
    samples = _valid_samples(ws, ("site_code",)).select("sample_id", "sequence", "site_code")
    matches = matching.classify(matching.score_samples(samples, panel, "best"), keep=("site_code", "sequence"))
    novel = _write_read(matches.where(F.col("pct_diff") > threshold).select(
        "sample_id", "sequence", "site_code", F.col("pct_diff").alias("whole_pct_diff")), ws.table("novel"))
    trimmed = _write_read(genes.trim_to_gene(matching.spread(novel, rows_per_task=512), panel_ops.collect_panel(panel),
                                             keep=("site_code", "whole_pct_diff")), ws.table("trimmed"))
    return genes.explain_novel(trimmed, panel, threshold).select(
        "sample_id", "site_code", F.col("whole_pct_diff").alias("pct_diff"), "ref_id",
        F.col("pct_diff").alias("gene_pct_diff"), "true_pct_diff", "reason")


def sort_samples_into_group_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid samples written as sequence files, one folder per closest member, and read back from there."""
    ws = Workspace(spark, tables_dir, "group-folders")
    samples = _valid_samples(ws).select("sample_id", "sequence")
    matches = matching.classify(matching.score_samples(samples, _panel(ws), "best"), keep=("sequence",))
    grouped = _write_read(matches.select("ref_id", "sample_id", "sequence"), ws.table("grouped"))
    write_group_folders(grouped, ws.table("groups"))
    return read_group_folders(spark, ws.table("groups"))


def match_novel_samples_to_records(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """For samples over ``threshold`` percent from every member, the closest annotated record.

    Such a record is a candidate for the panel.  The catalogue of records may
    outgrow what tasks can hold, so it meets the samples in blocks.
    """
    ws = Workspace(spark, tables_dir, "novel-records")
    samples = _valid_samples(ws).select("sample_id", "sequence")
    matches = matching.classify(matching.score_samples(samples, _panel(ws), "best"), keep=("sequence",))
    novel = _write_read(matches.where(F.col("pct_diff") > threshold).select(
        "sample_id", "sequence", F.col("ref_id").alias("panel_ref_id"), F.col("pct_diff").alias("panel_pct_diff")),
        ws.table("novel"))
    # A record's id sorts by path, then by number.
    record_id = F.concat_ws("\n", "file_path", F.lpad(F.col("record_no").cast("string"), 10, "0"), "accession")
    catalogue = _write_read(record_src.record_sequences(ws.read("record_files")).select(
        record_id.alias("ref_id"), "sequence"), ws.table("records"))
    best = matching.score_in_blocks(novel, catalogue, best_only=True).where(F.size("scores") > 0).select(
        "sample_id", "panel_ref_id", "panel_pct_diff", F.get("scores", F.lit(0)).alias("_b"))
    part = F.split("_b.ref_id", "\n")
    return best.select(
        "sample_id", part[0].alias("record_path"), part[1].cast("int").alias("record_no"), part[2].alias("accession"),
        F.col("_b.pct_diff").alias("record_pct_diff"), "panel_ref_id", "panel_pct_diff")


def ambiguous_calls(spark: SparkSession, tables_dir: str, max_margin: float = 0.5) -> DataFrame:
    """Strain calls whose best two members are within ``max_margin`` percent."""
    ws = Workspace(spark, tables_dir, "ambiguous")
    scored, panel = _scored(ws)
    calls = matching.strain_calls(scored, panel)
    labels = panel.select(F.col("ref_id").alias("_rid"), F.col("label").alias("_rlabel"))
    close = calls.where(F.col("margin").isNotNull() & (F.col("margin") <= max_margin))
    return close.join(panel_ops.broadcast_if_small(labels), F.col("runner_up_id") == F.col("_rid"), "left").select(
        "sample_id", "ref_id", "runner_up_id", "pct_diff", "margin", "is_tie",
        (~F.col("label").eqNullSafe(F.col("_rlabel"))).alias("labels_differ"))


def call_changes_after_reupload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For corrected files, whether the correction changed a record's closest member."""
    ws = Workspace(spark, tables_dir, "reupload")
    panel = _panel(ws)
    members = panel_ops.collect_panel(panel)
    deliveries = ws.read("sample_files", ["file_path", "arrived_at", "content"])
    ends = deliveries.groupBy("file_path").agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("latest_at"),
        (F.min(F.sha2("content", 256)) != F.max(F.sha2("content", 256))).alias("corrected"),
    ).where("corrected")
    versions = deliveries.join(ends, "file_path").where(
        (F.col("arrived_at") == F.col("first_at")) | (F.col("arrived_at") == F.col("latest_at"))
    ).withColumn("version", (F.col("arrived_at") == F.col("latest_at")).cast("int"))
    recs = staged_records(versions, ("version",)).where("valid").dropDuplicates(["source_path", "seq_id", "version"])
    recs = _write_read(recs.select(F.col("source_path").alias("file_path"), "seq_id", "version", "sequence"),
                       ws.table("versions"))
    scored = matching.with_panel_scores(matching.spread(recs, "file_path"), members)
    winners = scored.where(F.size("scores") > 0).select(
        "file_path", "seq_id", "version", F.get(F.col("scores"), 0)["ref_id"].alias("ref_id"))
    both = winners.groupBy("file_path", "seq_id").agg(
        F.min_by("ref_id", "version").alias("first_ref_id"),
        F.max_by("ref_id", "version").alias("latest_ref_id"),
        F.count(F.lit(1)).alias("_n"))
    return both.where(F.col("_n") == 2).select(
        "seq_id", "file_path", "first_ref_id", "latest_ref_id",
        (F.col("first_ref_id") != F.col("latest_ref_id")).alias("changed"))


# ---------------------------------------------------------------------------
# Reports by site, run, place and time


def calls_by_site_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per closest member, by submitting site and month of arrival."""
    matches, _ = _matches(Workspace(spark, tables_dir, "site-month"), ("site_code",))
    month = F.trunc(utc_date("arrived_at"), "month")
    return matches.groupBy("site_code", month.alias("month"), "ref_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("pct_diff").alias("mean_pct_diff"))


def site_divergence_summary(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Per site: samples, mean closest-member difference, and novel samples."""
    matches, _ = _matches(Workspace(spark, tables_dir, "site-divergence"), ("site_code",))
    return matches.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("pct_diff").alias("mean_pct_diff"),
        F.count(F.when(F.col("pct_diff") > threshold, 1)).alias("n_novel"))


def pct_diff_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of best-match difference per member."""
    matches, _ = _matches(Workspace(spark, tables_dir, "quantiles"))
    q = F.percentile_approx("pct_diff", F.array(F.lit(0.5), F.lit(0.9)), 10000)
    return matches.groupBy("ref_id").agg(F.count(F.lit(1)).alias("n_samples"), q.alias("_q")).select(
        "ref_id", "n_samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sequencing run: current files, quarantined records, early and late calls.

    Samples are staged once (with their run) and feed both the quarantine
    counts and the scoring; file counts come from a per-file aggregate that
    carries no content.
    """
    ws = Workspace(spark, tables_dir, "runs")
    deliveries = ws.read("sample_files", ["file_path", "arrived_at", "run_id", "content"])
    latest = deliveries.groupBy("file_path").agg(F.max_by(
        F.struct("run_id", (F.col("content") == "").alias("empty")), "arrived_at").alias("_l"))
    per_file = latest.groupBy(F.col("_l.run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("_l.empty"), 1)).alias("_n_empty"))
    staged = _staged_table(ws, ("run_id",))
    bad = staged.where(~F.col("valid")).groupBy("run_id").agg(F.count(F.lit(1)).alias("_n_bad"))
    scored, panel = _scored(ws, ("run_id",), staged=staged)
    calls = matching.strain_calls(scored, panel, keep=("run_id",))
    per_call = calls.groupBy("run_id").agg(
        F.count(F.when(F.col("label") == "early", 1)).alias("n_early"),
        F.count(F.when(F.col("label") == "late", 1)).alias("n_late"),
        F.avg("pct_diff").alias("mean_pct_diff"))
    out = per_file.join(bad, "run_id", "left").join(per_call, "run_id", "left")
    return out.select(
        "run_id", "n_files",
        (F.col("_n_empty") + F.coalesce("_n_bad", F.lit(0))).cast("long").alias("n_quarantined"),
        F.coalesce("n_early", F.lit(0)).cast("long").alias("n_early"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        "mean_pct_diff")


def _with_metadata(ws: Workspace, rows: DataFrame) -> DataFrame:
    """Join per-sample rows to the current metadata of their file stem."""
    meta = current_metadata(ws.read("sample_meta")).select(
        F.col("sample_id").alias("_meta_id"), "location_key", "collected_on")
    return rows.withColumn("_stem", id_stem("sample_id")).join(
        meta, F.col("_stem") == F.col("_meta_id"), "left").drop("_stem", "_meta_id")


def similarity_groups_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity groups split by the sample's normalised location."""
    ws = Workspace(spark, tables_dir, "groups-location")
    matches, _ = _matches(ws)
    return _group_summary(_with_metadata(ws, matches), ["location_key", "ref_id"])


def strain_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of samples called late, by collection week."""
    ws = Workspace(spark, tables_dir, "weekly")
    scored, panel = _scored(ws)
    calls = matching.strain_calls(scored, panel, keep=("arrived_at",))
    dated = _with_metadata(ws, calls).where(
        F.col("collected_on").isNotNull() & (F.col("collected_on") <= utc_date("arrived_at")))
    week = F.date_trunc("week", F.col("collected_on")).cast("date")
    return dated.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("label") == "late", 1)).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_samples"))


def lineage_share_by_site_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of each closest member among a site's samples, by collection week.

    Every member that a site ever saw has a row in each of the site's weeks,
    so that a displaced lineage falls to 0 instead of vanishing.
    """
    ws = Workspace(spark, tables_dir, "lineage-weeks")
    matches, _ = _matches(ws, ("site_code",))
    dated = _with_metadata(ws, matches).where(F.col("collected_on") <= utc_date("arrived_at"))
    week = F.date_trunc("week", F.col("collected_on")).cast("date")
    counts = dated.groupBy("site_code", week.alias("week_start"), "ref_id").agg(F.count(F.lit(1)).alias("n"))
    seen = F.collect_set("ref_id").over(Window.partitionBy("site_code"))
    weeks = counts.withColumn("_seen", seen).groupBy("site_code", "week_start").agg(
        F.first("_seen").alias("_seen"), F.sum("n").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("ref_id", "n"))).alias("_n"))
    return weeks.select("*", F.explode("_seen").alias("ref_id")).withColumn(
        "n_samples", F.coalesce(F.try_element_at("_n", F.col("ref_id")), F.lit(0)).cast("long")).select(
        "site_code", "week_start", "ref_id", "n_samples", (F.col("n_samples") / F.col("_total")).alias("share"))


def emerging_mutations(spark: SparkSession, tables_dir: str, min_share: float = 0.1) -> DataFrame:
    """Edits against the earliest known reference that have become common, by month of collection."""
    ws = Workspace(spark, tables_dir, "emerging")
    earliest = _panel(ws).where("collected_on is not null").orderBy("collected_on", "ref_id").first()
    samples = _valid_samples(ws).select("sample_id", "sequence", "arrived_at")
    dated = _with_metadata(ws, samples).where(F.col("collected_on") <= utc_date("arrived_at"))
    if earliest is None:  # nothing to compare with
        dated = dated.limit(0)
    dated = _write_read(dated.select("sample_id", "sequence", F.trunc("collected_on", "month").alias("month")), ws.table("dated"))
    ref = F.lit(earliest["sequence"] if earliest else "")
    edited = matching.spread(dated).select("month", mutations.edits_between(ref, "sequence").alias("edits"))
    return mutations.emerging(_write_read(mutations.certain_edits(edited, F.length(ref)), ws.table("edits")), min_share)


def panel_coverage_gaps(spark: SparkSession, tables_dir: str, threshold: float = 1.0) -> DataFrame:
    """Sites and months whose median best-match difference is over ``threshold`` percent.

    Such a site sends samples of a lineage that the panel lacks.
    """
    matches, _ = _matches(Workspace(spark, tables_dir, "coverage-gaps"), ("site_code",))
    month = F.trunc(utc_date("arrived_at"), "month")
    return matches.groupBy("site_code", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.median("pct_diff").alias("median_pct_diff"),
    ).where(F.col("median_pct_diff") > threshold)


def late_arrival_calls(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Samples that arrived more than ``min_days`` after collection, with their call."""
    ws = Workspace(spark, tables_dir, "late-arrivals")
    scored, panel = _scored(ws)
    calls = matching.strain_calls(scored, panel, keep=("arrived_at",))
    dated = _with_metadata(ws, calls).where(F.col("collected_on").isNotNull())
    days = F.datediff(utc_date("arrived_at"), F.col("collected_on"))
    return dated.where(days > min_days).select(
        "sample_id", "collected_on", "arrived_at", days.cast("int").alias("days_late"), "ref_id", "label")


# ---------------------------------------------------------------------------
# Annotated records


def extract_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every protein translation in the annotated record files, whole."""
    return record_src.translations(Workspace(spark, tables_dir, "translations").read("record_files"))


def cds_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coding features of every annotated record."""
    return record_src.cds_features(Workspace(spark, tables_dir, "cds").read("record_files"))


# ---------------------------------------------------------------------------
# Model stage


def model_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the nearest-reference model on the panel, save and reload it, classify the samples."""
    ws = Workspace(spark, tables_dir, "model")
    model = NearestReference().fit(_panel(ws))
    model.write().save(ws.table("model"))
    reloaded = NearestReferenceModel.load(ws.table("model"))
    samples = matching.spread(_valid_samples(ws).select("sample_id", "sequence"))
    return reloaded.transform(samples)


# ---------------------------------------------------------------------------
# Sample-to-sample similarity


def near_duplicate_samples(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of valid samples at most ``max_distance`` edits apart."""
    ws = Workspace(spark, tables_dir, "near-duplicates")
    return similarity.near_duplicate_pairs(_valid_samples(ws).select("sample_id", "sequence"), max_distance)


def sample_similarity_clusters(spark: SparkSession, tables_dir: str, max_pct: float = 1.0) -> DataFrame:
    """Connected clusters of samples linked at ``pct_diff <= max_pct``, independent of the panel.

    The panel members serve only as pivots that settle most links by the
    triangle inequality; the clusters are the same with any pivots or none.
    """
    ws = Workspace(spark, tables_dir, "clusters")
    pivots = panel_ops.collect_panel(_panel(ws))
    return similarity.clusters(_valid_samples(ws).select("sample_id", "sequence"), max_pct, pivots)


def approx_classify(spark: SparkSession, tables_dir: str, slack: float = 1.0) -> DataFrame:
    """Fast classification within ``slack`` percent of the exact best member.

    Aligns each sample with the member nearest by q-gram profile and only
    with the others whose q-gram lower bound could beat it by more than
    ``slack``.
    """
    ws = Workspace(spark, tables_dir, "approx-classify")
    members = panel_ops.collect_panel(_panel(ws))
    samples = matching.spread(_valid_samples(ws).select("sample_id", "sequence"))
    return matching.approx_best(samples, members, slack)
