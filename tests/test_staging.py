"""Staging delivered files, merging late arrivals, reading back by id."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seqmatch.plans.workspace import Workspace
from seqmatch.sources.staging import (compact_staging, merge_deliveries, merge_staged, read_staged, stage_samples, write_staged,
                                      write_staging)

T0 = dt.datetime(2024, 1, 1)

# Made-up deliveries: a re-upload, an exact repeat, two files sharing a stem,
# an id of digits only, an empty file and a multi-record file.
DELIVERIES = [
    ("in/A/run1/s1.fa", T0, ">s1\nacgt\n"),
    ("in/A/run1/s1.fa", T0 + dt.timedelta(days=3), ">s1\nACGA\n"),
    ("in/A/run1/s2.fa", T0, ">s2\nAC\n"),
    ("in/A/run1/s2.fa", T0, ">s2\nAC\n"),
    ("in/A/run2/dup.fa", T0, ">d\nGG\n"),
    ("in/B/run3/dup.txt", T0 + dt.timedelta(days=1), ">d\nTT\n"),
    ("in/B/run3/007.fa", T0, ">x\nNNRY\n"),
    ("in/B/run3/empty.fa", T0, ""),
    ("in/B/run3/pair.fa", T0 + dt.timedelta(days=2), ">p\nAC\n>p/2\nXX\n"),
]


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.createDataFrame(DELIVERIES, "file_path string, arrived_at timestamp, content string")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_stage_keeps_latest_and_parses(deliveries):
    got = {r.seq_id: r for r in stage_samples(deliveries).collect()}
    assert set(got) == {"s1", "s2", "dup", "007", "pair#1", "pair#2"}
    assert got["s1"].sequence == "ACGA"
    assert got["dup"].sequence == "TT" and got["dup"].source_path == "in/B/run3/dup.txt"
    assert (got["007"].n_ambiguous, got["007"].valid) == (4, True)
    assert got["pair#2"].valid is False and got["pair#1"].valid is True


@pytest.mark.parametrize("days", [0, 1, 2, 3, 10])
def test_merge_equals_staging_everything(spark, deliveries, days):
    cutoff = T0 + dt.timedelta(days=days)
    path = Workspace(spark, "/unused", "merge-test").table("staged")
    write_staging(deliveries.where(F.col("arrived_at") < cutoff), path)
    late = deliveries.where(F.col("arrived_at") >= cutoff)
    merge_deliveries(spark, path, late)
    once = _rows(read_staged(spark, path))
    merge_deliveries(spark, path, late)
    assert _rows(read_staged(spark, path)) == once
    assert once == _rows(stage_samples(deliveries))


def test_newer_upload_replaces_a_files_records(spark):
    # Made-up deliveries: a two-record file corrected to one record, then emptied.
    rows = [("in/x.fa", T0, ">a\nAC\n>b\nGT\n"), ("in/x.fa", T0 + dt.timedelta(days=1), ">a\nAC\n"),
            ("in/y.fa", T0, ">y\nAC\n"), ("in/y.fa", T0 + dt.timedelta(days=2), "")]
    df = spark.createDataFrame(rows, "file_path string, arrived_at timestamp, content string")
    path = Workspace(spark, "/unused", "merge-replace").table("staged")
    write_staging(df.where(F.col("arrived_at") == T0), path)
    assert {r.seq_id for r in read_staged(spark, path).collect()} == {"x#1", "x#2", "y"}
    merge_deliveries(spark, path, df.where(F.col("arrived_at") > T0))
    assert _rows(read_staged(spark, path)) == _rows(stage_samples(df))


def test_per_id_upsert_keeps_later_arrival(spark, deliveries):
    path = Workspace(spark, "/unused", "merge-staged").table("staged")
    write_staged(stage_samples(deliveries.where(F.col("arrived_at") > T0)), path)
    merge_staged(spark, path, stage_samples(deliveries.where(F.col("arrived_at") == T0)))
    got = {r.seq_id: r.sequence for r in read_staged(spark, path).collect()}
    assert got["s1"] == "ACGA" and got["dup"] == "TT" and got["s2"] == "AC"


def test_read_by_ids(spark, deliveries):
    path = Workspace(spark, "/unused", "ids-test").table("staged")
    write_staged(stage_samples(deliveries), path)
    assert [r.seq_id for r in read_staged(spark, path, ["007", "007", "7", "S1", "s1"]).collect()] \
        in (["007", "s1"], ["s1", "007"])
    assert read_staged(spark, path, []).count() == 0
    assert read_staged(spark, path).count() == 6
    assert dict(read_staged(spark, path).dtypes)["seq_id"] == "string"


def test_merge_matches_full_staging_on_tables(spark, small_tables):
    deliveries = spark.read.parquet(os.path.join(small_tables, "sample_files.parquet"))
    cutoff = deliveries.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    path = Workspace(spark, small_tables, "merge-tables").table("staged")
    write_staging(deliveries.where(F.col("arrived_at") < cutoff), path)
    merge_deliveries(spark, path, deliveries.where(F.col("arrived_at") >= cutoff))
    assert _rows(read_staged(spark, path)) == _rows(stage_samples(deliveries))


def test_merge_writes_only_its_own_part(spark, deliveries):
    """Earlier parts are neither read nor written by a merge, and compacting keeps every row."""
    path = Workspace(spark, "/unused", "parts-test").table("staged")
    first = write_staging(deliveries.where(F.col("arrived_at") == T0), path)
    files = list(Path(first.removeprefix("file:")).glob("*.parquet"))
    content = {f: f.read_bytes() for f in files}
    for f in files:
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
        f.write_bytes(b"unreadable")
    merge_deliveries(spark, path, deliveries.where(F.col("arrived_at") > T0))
    for f in files:
        assert f.read_bytes() == b"unreadable"
        f.write_bytes(content[f])
    expected = _rows(stage_samples(deliveries))
    assert _rows(read_staged(spark, path)) == expected
    compact_staging(spark, path)
    for f in files:
        f.write_bytes(b"unreadable")  # reads begin at the compacted rows
    assert _rows(read_staged(spark, path)) == expected
    merge_deliveries(spark, path, spark.createDataFrame(
        [("in/B/run3/pair.fa", T0 + dt.timedelta(days=9), "")], deliveries.schema))
    assert {r.seq_id for r in read_staged(spark, path).collect()} == {"s1", "s2", "dup", "007"}
    compact_staging(spark, path)
    assert {r.seq_id for r in read_staged(spark, path, ["s1", "pair#1", "dup"]).collect()} == {"s1", "dup"}


def _scanned(df):
    """Rows that Parquet hands on before Spark filters them."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_reads_few_row_groups(spark):
    path = Workspace(spark, "/unused", "lookup-test").table("staged")
    rows = spark.range(0, 40_000, 1, 40).select(
        F.concat(F.lit("s"), F.hash("id")).alias("seq_id"), F.lit("h").alias("header"), F.lit("ACGT").alias("sequence"),
        F.lit("p").alias("source_path"), F.lit(T0).alias("arrived_at"), F.lit(4).cast("long").alias("length"),
        F.lit(0).cast("long").alias("n_ambiguous"), F.lit(True).alias("valid"))
    write_staged(rows, path)
    ids = [r.seq_id for r in rows.where("id % 3700 = 5").collect()]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = read_staged(spark, path, [*ids, "missing"])
        assert found.count() == len(ids) == 11 and _scanned(found) <= 12_000
        assert _scanned(read_staged(spark, path)) == 40_000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
