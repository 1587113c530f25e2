"""Group folders of sequence files."""

from seqmatch.plans import jobs
from seqmatch.sources.groups import read_group_folders, write_group_folders

SCHEMA = "ref_id string, sample_id string, sequence string"


def test_ids_come_back_and_a_rerun_replaces(spark, tmp_path):
    """Ids made up of characters that paths and readers treat specially."""
    rows = [("007", "s 1+x.v2"), ("007", "a%2Fb"), ("a=b c", "00012"), ("a=b c", "Ørsted#2"), ("x#1", ">odd"), ("x%20", "x")]
    rows = [(ref, sample, "ACGTN" * (i + 1)) for i, (ref, sample) in enumerate(rows)]
    path = str(tmp_path / "groups")
    assert read_group_folders(spark, path).count() == 0
    write_group_folders(spark.createDataFrame(rows, SCHEMA), path, file_samples=1)
    assert sorted(map(tuple, read_group_folders(spark, path).collect())) == sorted(rows)
    moved = [("x#1", *rows[0][1:]), *rows[2:]]
    write_group_folders(spark.createDataFrame(moved, SCHEMA), path)
    assert sorted(map(tuple, read_group_folders(spark, path).collect())) == sorted(moved)


def test_job_equals_the_matches(spark, small_tables):
    found = jobs.sort_samples_into_group_folders(spark, small_tables)
    staged = {r.sample_id: r.sequence for r in jobs.valid_samples(spark, small_tables).collect()}
    matches = jobs.classify_sample_files(spark, small_tables).collect()
    assert sorted(map(tuple, found.collect())) == sorted((r.ref_id, r.sample_id, staged[r.sample_id]) for r in matches)
