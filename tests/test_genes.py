"""The gene inside a sample, and why samples look novel."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from seqmatch.functions import distance
from seqmatch.functions.distance import nearest_parts, unit_distances
from seqmatch.operators.genes import explain_novel, trim_to_gene
from seqmatch.operators.panel import PanelMembers
from seqmatch.plans import jobs

BASES = st.text(alphabet="ACN", min_size=1, max_size=12)


def plain_part(sample, refs):
    """The same choice by scoring every part of the sample."""
    def score(j, start, end):
        return int(unit_distances([sample[start:end]], refs[j])[0])

    parts = [(start, end) for start in range(len(sample)) for end in range(start + 1, len(sample) + 1)]
    best = [min(score(j, *p) for p in parts) for j in range(len(refs))]
    j = min(range(len(refs)), key=lambda j: (best[j] / len(refs[j]), j))
    start, end = min((p for p in parts if score(j, *p) == best[j]), key=lambda p: (p[0], -p[1]))
    return j, best[j], start, end - start


@settings(max_examples=150, deadline=None)
@given(st.lists(BASES, min_size=1, max_size=3), st.lists(BASES, min_size=1, max_size=3))
def test_nearest_part_equals_scoring_every_part(samples, refs):
    assert nearest_parts(samples, refs) == [plain_part(s, refs) for s in samples]


def test_missing_samples_and_panels():
    assert nearest_parts([None, "", "AC"], ["AC"]) == [None, None, (0, 0, 0, 2)]
    assert nearest_parts(["AC"], []) == [None]


def test_only_likely_members_are_aligned_and_long_samples_stay_apart(monkeypatch):
    """Made-up members and samples: each sample holds one member, and one sample is far longer."""
    rng = random.Random(7)
    bases = lambda n: "".join(rng.choices("ACGT", k=n))
    members = [bases(300) for _ in range(10)]
    samples = [bases(5) + members[i % 10] + bases(5) for i in range(100)] + [bases(2000) + members[3] + bases(2000)]
    filled, columns = [], distance._packed_columns

    def counted(patterns, text, anywhere=False):
        filled.append(len(patterns) * max(map(len, patterns)))
        return columns(patterns, text, anywhere)

    monkeypatch.setattr(distance, "_packed_columns", counted)
    found = nearest_parts(samples, members)
    assert found == [(i % 10, 0, 5, 300) for i in range(100)] + [(3, 0, 2000, 300)]
    assert sum(filled) <= 3 * sum(map(len, samples))  # there, back, and to the end


def test_reasons_of_novel_samples(spark):
    """Samples made up for each reason."""
    gene = "ACGTTGCAACGGTCATTACGGATCCATGAC"
    panel = spark.createDataFrame([("g", gene)], "ref_id string, sequence string")
    rows = {"ends": "T" * 9 + gene + "G" * 9, "cut": gene[12:], "unread": gene[:10] + "N" * 12 + gene[22:],
            "blank": "N" * 40, "other": "T" * 30}
    samples = spark.createDataFrame(list(rows.items()), "sample_id string, sequence string")
    trimmed = trim_to_gene(samples, PanelMembers(("g",), (gene,)))
    found = {r.sample_id: r for r in explain_novel(trimmed, panel).collect()}
    assert {k: r.reason for k, r in found.items()} == {
        "ends": "extra_ends", "cut": "incomplete", "unread": "incomplete", "blank": "incomplete", "other": "divergent"}
    assert (found["ends"].trimmed, found["ends"].start_pos, found["ends"].pct_diff) == (gene, 10, 0.0)
    assert all(r.true_pct_diff <= r.pct_diff <= 100 for r in found.values())


def test_jobs_agree_with_whole_sequence_scores(spark, small_tables):
    whole = {r.sample_id: r for r in jobs.classify_sample_files(spark, small_tables).collect()}
    trimmed = {r.sample_id: r for r in jobs.trim_samples_to_gene(spark, small_tables).collect()}
    assert trimmed.keys() == whole.keys()
    scores = {(r.sample_id, r.ref_id): r.distance for r in jobs.pair_scores(spark, small_tables).collect()}
    assert all(r.distance <= scores[s, r.ref_id] for s, r in trimmed.items())
    novel = {r.sample_id for r in jobs.novel_sample_alerts(spark, small_tables).collect()}
    explained = jobs.explain_novel_samples(spark, small_tables).collect()
    assert {r.sample_id for r in explained} == novel
    assert all((r.ref_id, r.gene_pct_diff) == (trimmed[r.sample_id].ref_id, trimmed[r.sample_id].pct_diff) for r in explained)
