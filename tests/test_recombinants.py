"""Samples whose halves come from different panel members."""

from seqmatch.operators.matching import recombinants
from seqmatch.operators.panel import PanelMembers

# Made-up members and samples.
A, B = "AAAAAAAAAACCCCCCCCCC", "GGGGGGGGGGTTTTTTTTTT"


def test_only_mixed_samples_are_candidates(spark):
    samples = spark.createDataFrame(
        [("mixed", A[:10] + B[10:]), ("whole", A), ("near", "T" + B[1:]), ("short", "A"), ("far", "N" * 20)],
        "sample_id string, sequence string")
    rows = [tuple(r) for r in recombinants(samples, PanelMembers(("a", "b"), (A, B))).collect()]
    assert rows == [("mixed", "a", 0.0, "b", 0.0)]
    assert recombinants(samples, PanelMembers(("a",), (A,))).count() == 0


def test_scores_are_not_made_anew_for_every_member(spark):
    samples = spark.createDataFrame([("whole", A)], "sample_id string, sequence string")
    plan = recombinants(samples, PanelMembers(("a", "b"), (A, B)))._jdf.queryExecution().optimizedPlan().toString()
    # Per half: the row is kept or not by its closest members, and shows the first; the filter also asks whether there are any.
    assert plan.count("sort_array(") <= 5
