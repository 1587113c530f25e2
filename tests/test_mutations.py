"""Edits of samples against their closest member."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqmatch.operators.mutations import certain_edits, consensus, edits, emerging, group_mutations, with_edits
from seqmatch.operators.panel import PanelMembers
from seqmatch.plans import jobs

BASES = st.text(alphabet="ACGN", max_size=14)


def slow_edits(ref, sample):
    """The same walk over the full matrix of distances."""
    d = [[max(i, j) if not i or not j else 0 for j in range(len(sample) + 1)] for i in range(len(ref) + 1)]
    for i in range(1, len(ref) + 1):
        for j in range(1, len(sample) + 1):
            d[i][j] = min(d[i - 1][j - 1] + (ref[i - 1] != sample[j - 1]), d[i - 1][j] + 1, d[i][j - 1] + 1)
    i, j, found, inserted = len(ref), len(sample), [], {}
    while i or j:
        if i and j and d[i][j] == d[i - 1][j - 1] + (ref[i - 1] != sample[j - 1]):
            i, j = i - 1, j - 1
            if ref[i] != sample[j]:
                found.append((i + 1, 0, ref[i], sample[j]))
        elif i and d[i][j] == d[i - 1][j] + 1:
            i -= 1
            found.append((i + 1, 0, ref[i], "-"))
        else:
            j -= 1
            inserted.setdefault(i, []).append(sample[j])
    for at, bases in inserted.items():
        found += [(at, n, "-", base) for n, base in enumerate(reversed(bases), 1)]
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(BASES, BASES)
def test_edits_equal_the_walk_over_the_full_matrix(ref, sample):
    assert sorted(edits(ref, sample)) == slow_edits(ref, sample)


def test_edits_are_counted_per_group(spark):
    members = PanelMembers(("a", "b"), ("ACGT", "TTTT"))
    rows = spark.createDataFrame([("a", "ACGT"), ("a", "AGT"), ("a", "AGTCC"), ("b", "TTTT")], "ref_id string, sequence string")
    found = {tuple(r) for r in group_mutations(with_edits(rows, members)).collect()}
    assert found == {("a", 2, 0, "C", "-", 2, 2 / 3), ("a", 4, 1, "-", "C", 1, 1 / 3), ("a", 4, 2, "-", "C", 1, 1 / 3)}


def test_edits_add_up_to_the_distances(spark, small_tables):
    counted = jobs.group_mutations(spark, small_tables).groupBy("ref_id").agg(F.sum("n_samples"))
    groups = jobs.similarity_groups(spark, small_tables).where("total_distance > 0").select("ref_id", "total_distance")
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, groups.collect()))


def lined_up(ref, sample):
    """Sample character at each reference position, inserted ones by place, and the outermost paired positions."""
    at, inserted = dict(enumerate(ref, 1)), {}
    for position, insert_no, _, base in slow_edits(ref, sample):
        (inserted if insert_no else at)[(position, insert_no) if insert_no else position] = base
    paired = [p for p, base in at.items() if base != "-"]
    return at, inserted, (min(paired), max(paired)) if paired else (1, 0)


def plain_consensus(ref, samples):
    """The vote, position by position."""
    rows = [lined_up(ref, s) for s in samples]

    def winner(votes, own=None):
        return min(set(votes), key=lambda v: (-votes.count(v), v != own, v)) if votes else own

    out = []
    for position in range(len(ref) + 1):
        if position:
            own = ref[position - 1]
            out.append(winner([at[position] for at, _, (first, last) in rows
                               if at[position] in "ACGTU-" and first <= position <= last], own))
        for number in range(1, 20):
            there = [i[position, number] for _, i, _ in rows if (position, number) in i]
            if 2 * len(there) > len(samples):
                out.append(winner([b for b in there if b in "ACGTU"]) or "N")
    return "".join(out).replace("-", "")


def test_consensus_and_emerging_edits_equal_plain_counts(spark):
    """Made-up groups whose samples lose, gain and change letters."""
    rng = random.Random(5)
    groups = {}
    for g in range(40):
        ref = "".join(rng.choices("ACGTN", weights=(5, 5, 5, 5, 1), k=rng.randint(1, 14)))
        common = "".join(rng.choice(["", b, b, b, b + rng.choice("ACN"), "T"]) for b in ref) or "A"
        groups[f"g{g}"] = ref, ["".join(rng.choice([b] * 9 + ["", "N", "A"]) for b in common)[rng.choice([0, 0, 3]):] or "N"
                                for _ in range(rng.randint(1, 6))]
    panel = spark.createDataFrame([(g, ref) for g, (ref, _) in groups.items()] + [("none", "ACGT")], "ref_id string, sequence string")
    rows = spark.createDataFrame([(g, s) for g, (_, samples) in groups.items() for s in samples], "ref_id string, sequence string")
    members = PanelMembers(tuple(groups), tuple(ref for ref, _ in groups.values()))
    found = {r.ref_id: r for r in consensus(with_edits(rows, members), panel).collect()}
    assert {g: r.consensus for g, r in found.items()} == {g: plain_consensus(*group) for g, group in groups.items()}
    assert all(r.n_samples == len(groups[g][1]) for g, r in found.items())
    assert all(r.distance == len(slow_edits(groups[g][0], r.consensus)) for g, r in found.items())

    counted = sorted((r.ref_id, *e) for r in certain_edits(with_edits(rows, members).join(
        panel.select("ref_id", F.length("sequence").alias("length")), "ref_id"), "length").collect() for e in r.edits)
    expected = []
    for g, (ref, samples) in groups.items():
        for s in samples:
            first, last = lined_up(ref, s)[2]
            expected += [(g, *e) for e in slow_edits(ref, s) if e[3] in "ACGTU" or e[3] == "-" and first <= e[0] <= last]
    assert counted == sorted(expected)


def test_emerging_months(spark):
    edit = [(3, 0, "A", "C")]
    rows = [("2024-01-01", [])] * 9 + [("2024-01-01", edit)] + [("2024-02-01", edit)] * 2 + [("2024-03-01", [])]
    frame = spark.createDataFrame(rows, "month string, edits array<struct<position:int,insert_no:int,ref_base:string,sample_base:string>>")
    assert [tuple(r) for r in emerging(frame, 0.2).collect()] == [(3, 0, "A", "C", "2024-01-01", "2024-02-01", 1.0, 0.0)]
    assert emerging(frame.limit(0)).count() == 0


def test_consensus_is_written_as_a_panel(spark, small_tables):
    built = jobs.build_group_consensus(spark, small_tables)
    folder = built.inputFiles()[0].rsplit("/", 2)[0]
    panel = jobs.load_reference_panel(spark, f"{folder}/panel")
    assert sorted(map(tuple, panel.select("ref_id", "sequence").collect())) == sorted(
        (r.ref_id, r.consensus) for r in built.collect())
    assert jobs.emerging_mutations(spark, small_tables).where("common_month < first_month or peak_share < 0.1").count() == 0
