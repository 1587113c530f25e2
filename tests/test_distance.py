"""Edit-distance kernels against a plain dynamic program."""

import numpy as np
from hypothesis import given, settings, strategies as st

from seqmatch.functions import distance as D

ALPHABET = "ACGTN"
seqs = st.text(alphabet=ALPHABET, max_size=40)


def plain_cost(ref: str, sample: str, ins: int = 1, dele: int = 1, sub: int = 1) -> int:
    """Least cost of turning ref into sample, cell by cell."""
    prev = [j * ins for j in range(len(sample) + 1)]
    for i, r in enumerate(ref, 1):
        cur = [i * dele] + [0] * len(sample)
        for j, s in enumerate(sample, 1):
            cur[j] = min(prev[j] + dele, cur[j - 1] + ins, prev[j - 1] + (0 if r == s else sub))
        prev = cur
    return prev[-1]


@settings(max_examples=200, deadline=None)
@given(st.lists(seqs, min_size=1, max_size=8), seqs)
def test_unit_distances_match_plain_dp(patterns, text):
    got = D.unit_distances(patterns, text)
    assert got.tolist() == [plain_cost(text, p) for p in patterns]


@settings(max_examples=100, deadline=None)
@given(seqs, seqs)
def test_identity_and_symmetry(a, b):
    assert D.unit_distances([a], a).tolist() == [0]
    assert D.unit_distances([a], b).tolist() == D.unit_distances([b], a).tolist()


def test_lanes_do_not_leak_between_long_and_short_patterns():
    rng = np.random.default_rng(7)
    ref = "".join(rng.choice(list("ACGT"), 300))
    patterns = [ref[: n] for n in (0, 1, 63, 64, 65, 200, 300)] + [ref + "A" * 90, "T" * 500]
    assert D.unit_distances(patterns, ref).tolist() == [plain_cost(ref, p) for p in patterns]


def test_many_lanes_in_one_pass():
    rng = np.random.default_rng(3)
    ref = "".join(rng.choice(list("ACGT"), 120))
    patterns = ["".join(rng.choice(list("ACGT"), int(rng.integers(80, 160)))) for _ in range(700)]
    got = D.unit_distances(patterns, ref)
    sample = rng.choice(len(patterns), 25, replace=False)
    assert [got[i] for i in sample] == [plain_cost(ref, patterns[i]) for i in sample]


def test_unicode_counts_characters():
    assert D.unit_distances(["é"], "e").tolist() == [1]
    assert D.pairwise_distances(["", "acgt", None], ["", "ACGT", "ACGT"]) == [0, 4, None]


@settings(max_examples=150, deadline=None)
@given(st.lists(seqs, min_size=1, max_size=5), seqs,
       st.integers(1, 4), st.integers(1, 4), st.integers(1, 4))
def test_weighted_matches_plain_dp(patterns, text, ins, dele, sub):
    got = D.weighted_distances(patterns, text, ins, dele, sub)
    assert got.tolist() == [plain_cost(text, p, ins, dele, sub) for p in patterns]


def test_distance_matrix_scores_repeats_once_and_keeps_nulls():
    out = D.distance_matrix(["ACGT", None, "ACGT", "AC"], ["ACGT", "A"])
    assert out == [[0, 3], None, [0, 3], [2, 1]]


@settings(max_examples=300, deadline=None)
@given(seqs, seqs, st.integers(0, 45))
def test_few_edits_match_plain_dp(a, b, most):
    cost = plain_cost(a, b)
    assert D.few_edits(a, b, most) == (cost if cost <= most else None)


def _edited(rng, text, n):
    letters = list(text)
    for at in rng.integers(0, len(text) - 1, n):
        letters[at] = str(rng.choice(["", "A", "C", "GT"]))
    return "".join(letters)


def test_whole_genomes_equal_the_full_pass():
    """Near and far pairs of 30,000 bases, some with long shared stretches moved apart."""
    rng = np.random.default_rng(5)
    genome = "".join(rng.choice(list("ACGT"), 30_000))
    others = [genome, _edited(rng, genome, 40), genome[700:] + "ACGT" * 9, _edited(rng, genome, 900), "é" + genome, genome[:9000]]
    assert D.unit_distances(others, genome).tolist() == [int(D._packed_pass([o], genome)[0]) for o in others]


@settings(max_examples=150, deadline=None)
@given(st.lists(seqs, min_size=1, max_size=5), seqs, st.integers(1, 9), st.integers(1, 4), st.integers(1, 9), st.integers(1, 6))
def test_weighted_costs_from_any_first_band(patterns, text, ins, dele, sub, band):
    got = D.weighted_distances(patterns, text, ins, dele, sub, band=band)
    assert got.tolist() == [plain_cost(text, p, ins, dele, sub) for p in patterns]


def test_bands_never_miss_a_nearer_way():
    """Edits of every kind and number, so that each band's width and its limits are met."""
    rng = np.random.default_rng(11)
    letters = list("ACGT")

    def edited(text, edits):
        out = list(text)
        for _ in range(edits):
            at, kind = int(rng.integers(len(out))), rng.integers(3)
            out[at:at + (kind > 0)] = [] if kind == 2 else [str(rng.choice(letters))]
        return "".join(out)

    text = "".join(rng.choice(letters, 400))
    patterns = [edited(text, int(n)) for n in rng.integers(0, 300, 500)]
    patterns += [text[n:] + text[:n] for n in range(1, 60)] + [text[n:] for n in range(60)] + ["N" * n + text for n in range(60)]
    assert D.unit_distances(patterns, text).tolist() == D._packed_pass(patterns, text).tolist()
    lengths, bits = np.array([len(p) for p in patterns]), D._letter_bits(patterns, set(text))
    for words in D.BAND_WORDS:
        distance, proven = D._band_pass(bits, lengths, text, words)
        true = D._packed_pass(patterns, text)
        assert (distance[proven] == true[proven]).all() and proven.any()
        within = np.abs(lengths - len(text)) < 16
        assert (distance[within] >= true[within]).all()


def test_near_samples_are_compared_in_bands(monkeypatch):
    """Samples that differ in few places never need their whole matrix."""
    monkeypatch.setattr(D, "_packed_pass", None)
    rng = np.random.default_rng(5)
    text = "".join(rng.choice(list("ACGT"), 1_400))
    patterns = [text[:k] + "N" * (k % 40) + text[k + k % 40:] for k in range(1_000)]
    assert D.unit_distances(patterns, text).tolist() == [k % 40 for k in range(1_000)]


def test_equal_costs_compare_all_members_at_once(monkeypatch):
    monkeypatch.setattr(D, "unit_distances", None)  # it prepares the samples anew for every member
    assert D.weighted_matrix(["ACGT", None, ""], ["ACG", "", "TTTT"], 3, 3, 3) == [[3, 12, 9], None, [9, 0, 12]]
    assert D.weighted_matrix([], ["ACG"], 1, 1, 1) == []


def test_unreadable_letters_do_not_widen_the_band(monkeypatch):
    rng = np.random.default_rng(5)
    ref = "".join(rng.choice(list("ACGT"), 1400))
    # Made-up samples with long runs of N and a few substitutions.
    samples = []
    for i in range(64):
        s = list(ref)
        s[100 + i:400 + i] = "N" * 300
        for at in rng.choice(range(600, 1400), 5):
            s[at] = "A"
        samples.append("".join(s))
    widths = []
    band_pass = D._band_pass
    monkeypatch.setattr(D, "_band_pass", lambda *args: widths.append(args[3]) or band_pass(*args))
    assert D.unit_distances(samples, ref).tolist() == [sum(a != b for a, b in zip(s, ref, strict=True)) for s in samples]
    assert widths == [1]


def test_pairs_of_many_texts_share_passes(monkeypatch):
    rng = np.random.default_rng(6)
    refs = ["".join(rng.choice(list("ACGT"), 300 + 3 * i)) for i in range(5)]
    left = [r[:i] + "T" + r[i:] for i in range(40) for r in refs] + ["ACGT" * 900, None]
    right = refs * 40 + [refs[0], refs[1]]
    passes = []
    band_pass = D._band_pass
    monkeypatch.setattr(D, "_band_pass", lambda *args: passes.append(1) or band_pass(*args))
    assert D.pairwise_distances(left, right) == [1] * 200 + [3600 - 300, None]
    assert len(passes) == 1


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ACé", max_size=9), st.text(alphabet="ACé", max_size=9), st.integers(0, 4))
def test_near_distance_matches_plain_dp(a, b, most):
    cost = plain_cost(a, b)
    assert D.near_distance(a, b, most) == (cost if cost <= most else -1)


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet="ACGT", min_size=20, max_size=60), st.text(alphabet="ACGT", min_size=20, max_size=60))
def test_an_edit_changes_few_gram_parities(a, b):
    first, second = D.gram_parities([a, b]).view(np.uint64)
    assert np.bitwise_count(first ^ second).sum() <= 2 * D.PART_GRAM * plain_cost(a, b)


def test_near_distance_with_many_edits_allowed():
    assert D.near_distance("A" * 300, "A" * 100 + "C" * 200, 250) == 200
    assert D.near_distance("A" * 300, "A" * 100 + "C" * 200, 199) == -1


def test_wide_sketches_tell_unreadable_runs_apart():
    rng = np.random.default_rng(11)
    text = "".join(rng.choice(list("ACGT"), 1450))  # made up for this test
    early, late = (text[:at] + "N" * 100 + text[at + 100:] for at in (200, 900))
    bits = D.gram_parities([text[:700] + "A" + text[700:], text, early, late], 5, 16).view(np.uint64)
    assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= 2 * 5
    assert np.bitwise_count(bits[2] ^ bits[3]).sum() > 2 * 5 * 14


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), seqs), max_size=6), st.lists(seqs, min_size=1, max_size=8))
def test_best_of_many_equals_best_match(samples, refs):
    assert D.best_of_many(samples, refs) == D.best_match(samples, refs)


def test_best_of_many_aligns_few_members(monkeypatch):
    """Made-up members are much alike, and every sample has a run of unreadable letters."""
    rng = np.random.default_rng(2)
    base = rng.choice(list("ACGT"), 600)

    def changed(n):
        text = base.copy()
        text[rng.choice(600, n, replace=False)] = rng.choice(list("ACGT"), n)
        return "".join(text)

    refs = [changed(12) for _ in range(300)]
    samples = [r[:at] + "N" * 60 + r[at + 60:] for r, at in zip(refs[:40], rng.integers(0, 540, 40).tolist(), strict=True)]
    expected, aligned, distances = D.best_match(samples, refs), [], D._distances
    monkeypatch.setattr(D, "_distances", lambda a, b, wanted: aligned.append(int(wanted.sum())) or distances(a, b, wanted))
    assert D.best_of_many(samples, refs) == expected
    assert sum(aligned) < 40 * 300 / 5
