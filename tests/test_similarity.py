"""Near-duplicate pairs, similarity clusters and approximate classification against brute force."""

import random

import pytest

from seqmatch.functions.distance import best_match, unit_distances
from seqmatch.operators import matching, panel as panel_ops


def _mutate(rng, s, n):
    s = list(s)
    for _ in range(n):
        i = rng.randrange(len(s))
        op = rng.random()
        if op < 0.4:
            s[i] = rng.choice("ACGT")
        elif op < 0.7 and len(s) > 1:
            del s[i]
        else:
            s.insert(i, rng.choice("ACGT"))
    return "".join(s)


def _made_up_samples(seed=5, n=70):
    """Made-up samples around two parents, with exact copies, tiny and odd-length ones."""
    rng = random.Random(seed)
    parents = ["".join(rng.choice("ACGT") for _ in range(220)) for _ in range(2)]
    rows = []
    for i in range(n):
        p = parents[i % 2]
        edits = rng.choice([0, 0, 1, 2, 3, 4, 6, 30])
        rows.append((f"s{i:03d}", _mutate(rng, p, edits) if edits else p))
    rows += [("t1", "A"), ("t2", "C"), ("t3", "AC"), ("t4", "ACG"), ("u1", parents[0][:150])]
    return rows


def _brute_pairs(rows, limit):
    out = set()
    for i, (a, sa) in enumerate(rows):
        d = unit_distances([s for _, s in rows], sa)
        for j, (b, _) in enumerate(rows):
            if a < b and d[j] <= limit:
                out.add((a, b, int(d[j])))
    return out


def test_best_match_equals_all_alignments():
    """Ties, copies, empty texts and nulls included, among members that lie close together and far apart."""
    rng = random.Random(8)
    root = "".join(rng.choice("ACGT") for _ in range(90))
    vary = lambda s, n: "".join(rng.choice(["", "A", "CG", "T", c]) if rng.random() < n else c for c in s)
    for members in (1, 2, 12, 40):
        refs = [vary(root, rng.choice([0, 0.02, 0.1, 0.6])) for _ in range(members)] + ["ACG", ""][:members % 3]
        samples = [vary(rng.choice(refs), rng.choice([0, 0.01, 0.05, 0.3])) for _ in range(150)] + ["", None, "A", root, root]
        for s, found in zip(samples, best_match(samples, refs), strict=True):
            scores = s is not None and [(100.0 * unit_distances([s], r)[0] / max(len(s), len(r), 1), j) for j, r in enumerate(refs)]
            assert found == (None if s is None else (min(scores)[1], unit_distances([s], refs[min(scores)[1]])[0]))


def test_approximate_match_bounds():
    rng = random.Random(2)
    refs = ["".join(rng.choice("ACGT") for _ in range(300)) for _ in range(6)]
    samples = [_mutate(rng, refs[i % 6], rng.choice([0, 2, 9, 40])) for i in range(120)] + [refs[3], None]
    found = best_match(samples, refs, slack=1.0)
    assert found[-1] is None and found[-2] == (3, 0)
    for s, f in zip(samples[:-1], found[:-1]):
        exact = unit_distances(refs, s)
        pct = [100.0 * d / max(len(s), len(r)) for d, r in zip(exact, refs)]
        j, d = f
        assert d == exact[j]
        assert pct[j] <= min(pct) + 1.0


def test_approx_classify_job_columns(spark):
    members = panel_ops.PanelMembers(("a", "b"), ("ACGTACGT", "TTTTACGT"))
    df = spark.createDataFrame([("x", "ACGTACGA"), ("y", "TTTTACGT")], "sample_id string, sequence string")
    rows = {r.sample_id: (r.ref_id, r.pct_diff) for r in matching.approx_best(df, members).collect()}
    assert rows == {"x": ("a", 12.5), "y": ("b", 0.0)}
