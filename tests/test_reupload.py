"""Corrected uploads: does the correction change a record's closest member?"""

import datetime as dt
import os
import tempfile

from seqmatch.plans import jobs

T0 = dt.datetime(2024, 1, 1)
R1 = "ACGTACGTACGTACGTACGT"
R2 = "TTGTACGAACGTACGTTTTT"


def test_call_changes_after_reupload(spark):
    root = tempfile.mkdtemp(prefix="seqmatch-reupload-")
    # Made-up tables: two references; file a is corrected towards r2, file b is
    # corrected but stays with r1, file c is only repeated exactly.
    spark.createDataFrame([("known/r1.txt", f">r1\n{R1}\n", T0), ("known/r2.fa", f">r2\n{R2}\n", T0)],
                          "file_path string, content string, modified_at timestamp") \
        .write.parquet(os.path.join(root, "ref_files.parquet"))
    spark.createDataFrame([("r1", "early", T0.date(), T0.date(), "l", "A1"), ("r2", "late", T0.date(), T0.date(), "l", "A2")],
                          "ref_id string, label string, collected_on date, added_on date, location string, "
                          "accession string").write.parquet(os.path.join(root, "ref_meta.parquet"))
    later = T0 + dt.timedelta(days=3)
    rows = [
        ("in/S/run1/a.fa", "S", "i", 1, T0, f">a\n{R1}\n"),
        ("in/S/run1/a.fa", "S", "i", 1, later, f">a\n{R2[:-1]}A\n"),
        ("in/S/run1/b.fa", "S", "i", 1, T0, f">b\n{R1}\n"),
        ("in/S/run1/b.fa", "S", "i", 1, later, f">b\n{R1[:-1]}G\n"),
        ("in/S/run1/c.fa", "S", "i", 1, T0, f">c\n{R2}\n"),
        ("in/S/run1/c.fa", "S", "i", 1, T0, f">c\n{R2}\n"),
    ]
    spark.createDataFrame(rows, "file_path string, site_code string, instrument_id string, run_id bigint, "
                                "arrived_at timestamp, content string") \
        .write.parquet(os.path.join(root, "sample_files.parquet"))
    got = {(r.seq_id, r.first_ref_id, r.latest_ref_id, r.changed)
           for r in jobs.call_changes_after_reupload(spark, root).collect()}
    assert got == {("a", "r1", "r2", True), ("b", "r1", "r1", False)}
