"""Choosing panel members from a catalogue, and costs that tell labels apart."""

import datetime as dt
import random
import uuid

import pytest

from seqmatch.functions.distance import pairwise_distances
from seqmatch.operators.catalogue import choose_members
from seqmatch.operators.costs import label_gaps
from seqmatch.operators.panel import panel_from_files, validate_panel
from seqmatch.plans import catalogue


def pct(a, b):
    return 100.0 * pairwise_distances([a], [b])[0] / max(len(a), len(b), 1)


def plain_members(rows, max_pct):
    """Ids of the members, one row after the other."""
    members = []
    for ref_id, sequence in sorted(rows):
        if all(pct(sequence, s) > max_pct for _, s in members):
            members.append((ref_id, sequence))
    return [m[0] for m in members]


@pytest.mark.parametrize("candidates", [5, 256])
@pytest.mark.parametrize("max_pct", [0.0, 10.0, 100.0])
def test_members_equal_a_plain_walk(spark, tmp_path, candidates, max_pct):
    rng = random.Random(candidates)
    roots = ["".join(rng.choices("ACGT", k=40)) for _ in range(4)]
    change = lambda s: "".join(rng.choice("ACGT") if rng.random() < 0.06 else c for c in s)
    rows = [(f"r{i:03}", change(rng.choice(roots))) for i in range(20)] + [("r900", roots[0]), ("r901", roots[0])]

    def save(table, name):
        path = str(tmp_path / f"{name}-{uuid.uuid4().hex}")
        table.write.parquet(path)
        return spark.read.parquet(path)

    table = spark.createDataFrame([*rows, ("r000-none", None)], "ref_id string, sequence string")
    found = choose_members(table, max_pct, save, candidates)
    assert sorted(r.ref_id for r in found.collect()) == plain_members(rows, max_pct)


def plain_cost(ref, sample, ins, dele, sub):
    row = [j * ins for j in range(len(sample) + 1)]
    for i, a in enumerate(ref, 1):
        row, last = [i * dele], row
        for j, b in enumerate(sample, 1):
            row.append(min(last[j] + dele, row[j - 1] + ins, last[j - 1] + (a != b) * sub))
    return row[-1]


def test_label_gaps_equal_plain_scores(spark):
    members = [("a", "ACGTACGTAC", "early"), ("b", "ACGTACG", "early"), ("c", "TTGTACGTCC", "late"), ("d", "TTGTCCGTCCA", "late"),
               ("e", "TTGT", "other"), ("f", "ACGT", None)]
    panel = spark.createDataFrame(members, "ref_id string, sequence string, label string")
    costs = [(1, 1, 1), (2, 2, 2), (3, 1, 2), (1, 3, 1), (1, 1, 1)]
    found = {(r.ins, r["del"], r["sub"]): r for r in label_gaps(panel, costs).collect()}
    assert found.keys() == set(costs)
    for triple, row in found.items():
        gaps = []
        for i, s, label in members[:4]:
            score = lambda r: 100.0 * plain_cost(r, s, *triple) / (max(len(r), len(s)) * max(triple))
            own = min(score(r) for k, r, other in members[:5] if k != i and other == label)
            other = min(score(r) for k, r, other in members[:5] if other != label)
            gaps.append((other - own) / max(own, other) if own or other else 0.0)
        assert (row.n_members, row.n_correct) == (4, sum(g > 0 for g in gaps))
        assert (row.min_gap, row.mean_gap) == pytest.approx((min(gaps), sum(gaps) / 4))
    best = min(found.values(), key=lambda r: (-r.n_correct, -round(r.min_gap, 9), r.ins, r["del"], r["sub"]))
    assert [r for r in found.values() if r.best] == [best]
    assert found[1, 1, 1][3:7] == found[2, 2, 2][3:7]


def test_labels_without_others(spark):
    schema = "ref_id string, sequence string, label string, added_on date"
    for rows in ([], [("a", "ACGT", "early", dt.date(2024, 1, 1))]):
        found = label_gaps(spark.createDataFrame(rows, schema), [(1, 1, 1), (1, 2, 1)]).orderBy("ins", "del").collect()
        assert [tuple(r)[3:] for r in found] == [(0, 0, None, None, True), (0, 0, None, None, False)]
    with pytest.raises(ValueError):
        label_gaps(spark.createDataFrame([], schema), [(0, 1, 1)])


def test_no_records(spark, small_tables, tmp_path):
    """Without records there is nothing to choose from, and samples have no features."""
    for name in ("ref_files", "ref_meta", "sample_files"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "file_path string, content string").write.parquet(f"{tmp_path}/record_files.parquet")
    assert catalogue.build_panel_from_catalogue(spark, str(tmp_path)).collect() == []
    assert catalogue.predict_sample_proteins(spark, str(tmp_path)).collect() == []
