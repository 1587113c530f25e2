"""A two-reference, five-sample set with hand-checked scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqmatch.operators import matching, panel as panel_ops

KNOWN = [
    ("early", "ACGTACGTACGTACGTACGT", "early", dt.date(2020, 2, 1)),
    ("late", "ACGTTCGTACGAACGTACCT", "late", dt.date(2023, 2, 15)),
]
UNKNOWN = [
    ("group_1", "ACGTACGTACGTACGTACGT"),     # equal to early
    ("group_33", "ACGTTCGTACGAACGTACCA"),    # late with one substitution
    ("group_56", "ACGTACGTACGTACGTAC"),      # early with two deletions
    ("group_65", "ACGTTCGTACGAACGTACCTGG"),  # late with two insertions
    ("group_90", "ACGTTCGTACGTACGTACAT"),    # as far from both
]
# sample, ref: distance, max_len, pct_diff, cost (2,3,1), cost (1,1,2)
EXPECTED = {
    ("group_1", "early"): (0, 20, 0.0, 0, 0),
    ("group_1", "late"): (3, 20, 15.0, 3, 6),
    ("group_33", "early"): (4, 20, 20.0, 4, 8),
    ("group_33", "late"): (1, 20, 5.0, 1, 2),
    ("group_56", "early"): (2, 20, 10.0, 6, 2),
    ("group_56", "late"): (4, 20, 20.0, 8, 6),
    ("group_65", "early"): (5, 22, 500 / 22, 7, 8),
    ("group_65", "late"): (2, 22, 200 / 22, 4, 2),
    ("group_90", "early"): (2, 20, 10.0, 2, 4),
    ("group_90", "late"): (2, 20, 10.0, 2, 4),
}


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(
        [(i, s, len(s), lab, d, d, i.upper()) for i, s, lab, d in KNOWN],
        "ref_id string, sequence string, length bigint, label string, collected_on date, "
        "added_on date, accession string")


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame(UNKNOWN, "sample_id string, sequence string")


@pytest.fixture(scope="module", params=["bitparallel", "builtin"])
def scored(request, panel, samples):
    members = panel_ops.collect_panel(panel)
    return matching.with_panel_scores(samples, members, method=request.param).cache()


def test_pair_scores(scored):
    got = {(r.sample_id, r.ref_id): (r.distance, r.max_len, r.pct_diff, r.pct_sim)
           for r in matching.pairs(scored).collect()}
    assert set(got) == set(EXPECTED)
    for key, (d, n, pct, *_) in EXPECTED.items():
        assert got[key][:2] == (d, n)
        assert got[key][2] == pytest.approx(pct, abs=1e-12)
        assert got[key][3] == pytest.approx(100 - pct, abs=1e-12)


def test_classify_each_sample(scored):
    got = {r.sample_id: r.ref_id for r in matching.classify(scored).collect()}
    assert got == {"group_1": "early", "group_33": "late", "group_56": "early",
                   "group_65": "late", "group_90": "early"}


def test_closest_sample_per_reference(scored):
    got = {r.ref_id: r.sample_id for r in matching.closest_sample(matching.pairs(scored)).collect()}
    assert got == {"early": "group_1", "late": "group_33"}


def test_strain_calls_margins_and_tie(scored, panel):
    calls = {r.sample_id: r for r in matching.strain_calls(scored, panel).collect()}
    margins = [calls[s].margin for s, _ in UNKNOWN]
    assert margins == pytest.approx([15, 15, 10, 300 / 22, 0])
    assert [s for s, _ in UNKNOWN if calls[s].is_tie] == ["group_90"]
    assert calls["group_1"].label == "early" and calls["group_1"].ref_collected_on == dt.date(2020, 2, 1)
    assert calls["group_33"].runner_up_id == "early"


def test_similarity_groups(scored):
    matches = matching.classify(scored)
    got = {r.ref_id: (r.n, r.total) for r in matches.groupBy("ref_id").agg(
        F.count("*").alias("n"), F.sum("distance").alias("total")).collect()}
    assert got == {"early": (3, 4), "late": (2, 3)}


def test_self_test_and_divergence(panel):
    assert all(r.passed and r.pct_sim == 100.0 for r in panel_ops.self_test(panel).collect())
    (pair,) = panel_ops.divergence(panel).collect()
    assert (pair.ref_a, pair.ref_b, pair.distance, pair.pct_sim) == ("early", "late", 3, 85.0)


@pytest.mark.parametrize("costs, column", [((2, 3, 1), 3), ((1, 1, 2), 4)])
def test_weighted_costs(panel, samples, costs, column):
    members = panel_ops.collect_panel(panel)
    costed = matching.with_weighted_costs(samples, members, *costs)
    got = {(r.sample_id, c.ref_id): c.cost for r in costed.collect() for c in r.costs}
    assert got == {k: v[column] for k, v in EXPECTED.items()}


def test_single_member_panel_has_no_runner_up(spark, samples):
    one = spark.createDataFrame([KNOWN[0]], "ref_id string, sequence string, label string, collected_on date")
    scored = matching.with_panel_scores(samples, panel_ops.collect_panel(one))
    calls = matching.strain_calls(scored, one).collect()
    assert all(r.runner_up_id is None and r.margin is None and not r.is_tie for r in calls)


def test_empty_panel_gives_no_matches(spark, samples):
    empty = spark.createDataFrame([], "ref_id string, sequence string")
    scored = matching.with_panel_scores(samples, panel_ops.collect_panel(empty))
    assert matching.classify(scored).count() == 0


def test_null_sequence_never_matches(spark, panel):
    samples = spark.createDataFrame([("s", None), ("t", "ACGT")], "sample_id string, sequence string")
    scored = matching.with_panel_scores(samples, panel_ops.collect_panel(panel))
    assert [r.sample_id for r in matching.classify(scored).collect()] == ["t"]


def test_panel_validation_rejects_duplicates_and_empty(spark):
    dup = spark.createDataFrame([("a", "AC"), ("a", "GT")], "ref_id string, sequence string")
    empty = spark.createDataFrame([("a", "")], "ref_id string, sequence string")
    for bad in (dup, empty):
        with pytest.raises(panel_ops.PanelError):
            panel_ops.validate_panel(bad)


def test_panel_size_is_checked_before_collecting(spark):
    big = spark.createDataFrame([(str(i), "ACGT") for i in range(20)], "ref_id string, sequence string")
    with pytest.raises(panel_ops.PanelError):
        panel_ops.collect_panel(big, max_members=10)
