"""Panels too large to ship whole meet the samples in blocks, with the same results."""

import random

import pytest
from pyspark.sql import functions as F

from seqmatch.operators import matching, panel as panel_ops
from seqmatch.plans import jobs


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_blocks_give_the_scores_of_a_shipped_panel(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    refs = spark.createDataFrame([(f"r{i}", word(rng.randrange(1, 60))) for i in range(23)] + [("none", None)], "ref_id string, sequence string")
    samples = spark.createDataFrame([(f"s{i}", word(rng.randrange(1, 60)), i) for i in range(90)], "sample_id string, sequence string, found int")
    samples = samples.withColumnRenamed("found", "extra")
    expected = {m: _rows(matching.score_samples(samples, refs, m).select("sample_id", "extra", "scores")) for m in ("best", "bitparallel")}
    monkeypatch.setattr(panel_ops, "MAX_PANEL_MEMBERS", 5)
    monkeypatch.setattr(matching, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(matching, "BLOCK_SAMPLES", 30)
    with pytest.raises(panel_ops.PanelTooLarge):
        panel_ops.collect_panel(refs)
    for method, rows in expected.items():
        assert _rows(matching.score_samples(samples, refs, method).select("sample_id", "extra", "scores")) == rows
    assert matching.score_in_blocks(samples, refs.limit(0)).where("size(scores) > 0").count() == 0


def test_jobs_run_above_the_limit(spark, small_tables, monkeypatch):
    names = ["classify_sample_files", "strain_calls", "closest_sample_per_reference"]
    expected = {n: _rows(getattr(jobs, n)(spark, small_tables)) for n in names}
    monkeypatch.setattr(panel_ops, "MAX_PANEL_MEMBERS", 5)
    for n in names:
        assert _rows(getattr(jobs, n)(spark, small_tables)) == expected[n], n


def test_scoring_tasks_hold_enough_samples_for_wide_bands(spark):
    """Half as many samples in a task take more time for each."""
    samples = spark.range(200_000).select(F.col("id").cast("string").alias("sample_id"))
    tasks = matching.spread(samples).rdd.getNumPartitions()
    assert tasks <= max(2 * spark.sparkContext.defaultParallelism, 200_000 // 8_000)
