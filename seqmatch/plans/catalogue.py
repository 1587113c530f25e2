"""Jobs around the catalogue of annotated records, and the choice of edit costs."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmatch.operators import matching, mutations, proteins
from seqmatch.operators.catalogue import choose_members
from seqmatch.operators.costs import label_gaps
from seqmatch.operators.panel import broadcast_if_small
from seqmatch.plans.jobs import reference_panel, valid_samples
from seqmatch.plans.workspace import Workspace
from seqmatch.sources.records import record_sequences, translated_features

ALL_COSTS = tuple(itertools.product((1, 2, 3), repeat=3))


def _saver(ws: Workspace):
    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(ws.table(name))
        return ws.spark.read.parquet(ws.table(name))
    return save


def _record_id(*before: Column) -> Column:
    """An id that sorts by what comes before, then by path and number."""
    return F.concat_ws("\n", *before, "file_path", F.lpad(F.col("record_no").cast("string"), 10, "0"))


def predict_sample_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proteins that every valid sample makes, beside those of the annotated record nearest to its closest member."""
    ws = Workspace(spark, tables_dir, "proteins")
    save = _saver(ws)
    files = ws.read("record_files")
    features = translated_features(files).withColumn("places", proteins.location_spans("whole_location"))
    features = features.groupBy("file_path", "record_no").agg(F.collect_list(
        F.struct("location", "gene", "protein_id", "places", "translation")).alias("features"))
    records = save(record_sequences(files).join(features, ["file_path", "record_no"]).select(
        _record_id().alias("ref_id"), "accession", "sequence", "features"), "records")

    panel = save(reference_panel(spark, tables_dir), "panel")
    nearest = matching.score_in_blocks(panel.select(F.col("ref_id").alias("sample_id"), "sequence"), records, best_only=True)
    nearest = nearest.select(F.col("sample_id").alias("member"), F.get("scores", F.lit(0))["ref_id"].alias("ref_id"))
    guides = save(nearest.join(records, "ref_id").select(
        F.col("member").alias("ref_id"), "accession", F.col("sequence").alias("record"), "features"), "guides")

    samples = valid_samples(spark, tables_dir).select("sample_id", "sequence")
    matches = matching.classify(matching.score_samples(samples, panel, "best"), keep=("sequence",))
    aligned = matches.select("sample_id", "ref_id", "sequence").join(broadcast_if_small(guides), "ref_id").select(
        "sample_id", "sequence", "accession", "features", F.length("record").alias("record_length"),
        mutations.edits_between("record", "sequence").alias("edits"))
    return proteins.sample_proteins(save(aligned, "aligned"))


def build_panel_from_catalogue(spark: SparkSession, tables_dir: str, max_pct: float = 1.0) -> DataFrame:
    """Panel members chosen among annotated records, and the member that stands for each record.

    Longer records come first.  The members are also written as reference
    files with metadata, in a folder that
    :func:`seqmatch.plans.jobs.load_reference_panel` can read.
    """
    ws = Workspace(spark, tables_dir, "catalogue-panel")
    save = _saver(ws)
    longest_first = F.lpad((F.lit(10 ** 10) - F.length("sequence")).cast("string"), 11, "0")
    records = save(record_sequences(ws.read("record_files")).withColumn("ref_id", _record_id(longest_first)), "records")
    members = save(choose_members(records.select("ref_id", "sequence"), max_pct, save), "members")
    best = matching.score_samples(records.select(F.col("ref_id").alias("sample_id"), "sequence"), members, "best")
    best = best.select(F.col("sample_id").alias("ref_id"), F.get("scores", F.lit(0)).alias("b"))
    part = F.split("b.ref_id", "\n")
    out = save(records.join(best, "ref_id").select(
        F.col("file_path").alias("record_path"), "record_no", "accession", (F.col("ref_id") == F.col("b.ref_id")).alias("is_member"),
        part[1].alias("member_path"), part[2].cast("int").alias("member_no"), F.col("b.pct_diff").alias("pct_diff")), "assigned")

    # Named by path and number, as neither file names nor accessions need be unique.
    name = F.concat(F.replace(F.url_encode("file_path"), F.lit("%2F"), F.lit("~")), F.lit("~"), "record_no")
    kept = records.join(members.select("ref_id"), "ref_id", "left_semi").withColumn("name", name)
    kept.select(F.concat("name", F.lit(".fasta")).alias("file_path"),
                F.concat(F.lit(">"), "accession", F.lit("\n"), "sequence", F.lit("\n")).alias("content"),
                F.current_timestamp().alias("modified_at")).write.parquet(ws.table("panel/ref_files.parquet"))
    kept.selectExpr("name as ref_id", "cast(null as string) as label", "cast(null as date) as collected_on",
                    "current_date() as added_on", "cast(null as string) as location", "accession",
                    ).write.parquet(ws.table("panel/ref_meta.parquet"))
    return out


def tune_edit_costs(spark: SparkSession, tables_dir: str, costs: Iterable[tuple[int, int, int]] = ALL_COSTS) -> DataFrame:
    """How clearly each setting of the edit costs tells early from late references."""
    ws = Workspace(spark, tables_dir, "edit-costs")
    return _saver(ws)(label_gaps(reference_panel(spark, tables_dir), costs), "gaps")
