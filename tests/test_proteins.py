"""Proteins of samples by the annotation of a record."""

import random

import pytest
from pyspark.sql import functions as F

from seqmatch.operators import proteins
from seqmatch.operators.mutations import edits, edits_between
from seqmatch.plans.catalogue import predict_sample_proteins
from seqmatch.plans.jobs import classify_sample_files


@pytest.mark.parametrize("location, expected", [
    ("35..1204", [(35, 1204, False)]),
    ("<7..>9", [(7, 9, False)]),
    ("12", [(12, 12, False)]),
    ("join(1..5,6..9,20..30)", [(1, 9, False), (20, 30, False)]),
    ("join(1..10,10..20)", [(1, 10, False), (10, 20, False)]),  # one base read twice, where the reading frame slips
    ("complement(join(1..5,8..9))", [(8, 9, True), (1, 5, True)]),
    ("join(complement(6..9),complement(1..5))", [(1, 9, True)]),
    ("complement(complement(3..4))", [(3, 4, False)]),
    ("AB123.1:3..9", None), ("join(1..5", None), ("1..5)", None), ("", None), (None, None),
])
def test_locations(location, expected):
    assert proteins.spans(location) == expected


def plain_part(ref, sample, places):
    """The same letters by walking along the alignment."""
    inserted, changed = {}, {}
    for position, number, _, base in edits(ref, sample):
        if number:
            inserted.setdefault(position, []).append(base)
        else:
            changed[position] = base.replace("-", "")
    out = ""
    for first, last, reverse in places:
        last, text = min(last, len(ref)), ""
        for p in range(first, last + 1):
            text += changed.get(p, ref[p - 1]) + ("".join(inserted.get(p, [])) if p < last else "")
        out += "".join({"A": "T", "C": "G", "G": "C", "T": "A", "N": "N"}[c] for c in reversed(text)) if reverse else text
    return out


def test_coding_parts_equal_a_walk_along_the_alignment(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("ACGTN") for _ in range(n))
    rows = []
    for _ in range(400):
        ref = word(rng.randint(1, 30))
        sample = "".join(rng.choice([c, c, c, c, "", word(1), c + word(2)]) for c in ref)
        places = [(a, a + rng.randint(0, 12), rng.random() < 0.3) for a in rng.choices(range(1, len(ref) + 1), k=rng.randint(1, 3))]
        rows.append((ref, sample, places))
    table = spark.createDataFrame(rows, "ref string, sample string, places array<struct<first:int,last:int,reverse:boolean>>")
    found = table.withColumn("edits", edits_between("ref", "sample")).select("ref", "sample", "places", proteins.coding_part(
        F.col("sample"), F.col("edits"), F.col("places"), F.length("ref")).alias("part")).collect()
    assert [r.part for r in found] == [plain_part(r.ref, r.sample, r.places) for r in found]


def test_translation(spark):
    cases = {"ATGGCUTAA": "MA", "ATGTAAGCC": "M*A", "ATGNNNAC": "MX", "TAATAG": "", "AT": "", "": "", None: None}
    table = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r.c: r.p for r in table.select("c", proteins.translate(F.col("c")).alias("p")).collect()} == cases


def test_every_sample_has_the_features_of_its_record(spark, small_tables):
    rows = predict_sample_proteins(spark, small_tables).collect()
    samples = {r.sample_id for r in classify_sample_files(spark, small_tables).collect()}
    assert {r.sample_id for r in rows} == samples
    assert len({(r.sample_id, r.location) for r in rows}) == len(rows)
    assert all(r.n_unread == r.protein.count("X") and 0 <= r.distance for r in rows)
    assert sum(r.distance <= 0.2 * len(r.protein) for r in rows) > len(rows) / 3
