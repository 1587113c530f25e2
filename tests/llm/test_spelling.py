import random
import re
from collections import Counter

import pytest

from seqmatch.llm import spelling
from seqmatch.llm.spelling import count_words, spelling_variants
from tests.llm.rows import DOCS, documents, odd_documents


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_variants(counts, times=10):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def varied_words(rng, n):
    """Made-up words of few syllables, and copies with a letter changed, so that many lie one apart."""
    words = {"".join(rng.choice(["ment", "tion", "eau", "er", "aaa", "é", "ab"]) for _ in range(rng.randint(3, 7))) for _ in range(n)}
    for w in rng.choices(sorted(words), k=n):
        for _ in range(2):
            at = rng.randrange(len(w) + 1)
            w = rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice("aeté") + w[at:], w[:at] + rng.choice("aeté") + w[at + 1:]])
            words.add(w)
    return sorted(w for w in words if len(w) >= 7)


@pytest.mark.parametrize("frequent", [1 << 13, 1 << 17])
def test_equals_all_pairs(spark, monkeypatch, frequent):
    """With a large dictionary of frequent grams and with a small one."""
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 1 << 10)
    rng = random.Random(frequent)
    counts = {w: rng.choice([1, 2, 30, 30, 500, 9000]) for w in varied_words(rng, 500)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, found.collect())) == plain_variants(counts)


def test_counts_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = ["Garten-GARTENS gärtners_Éclairs éclairs", None, "", "short words only", "x" * 30_000, "gartens " * 500]
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) > 6)
    rows = count_words(documents(spark, list(enumerate(texts)))).collect()
    assert {r.word: r.n for r in rows} == expected and len(rows) == len(expected)


def test_odd_rows(spark):
    odd = odd_documents(spark).withColumnRenamed("lang", "word")
    assert spelling_variants(count_words(odd)).count() > 10
    assert spelling_variants(count_words(spark.createDataFrame([], DOCS))).count() == 0
    rows = spark.createDataFrame([(None, 5), ("tiny", 3), ("gardens", 4), ("gardens", 6), ("gardenss", 1)], "word string, n long")
    assert set(map(tuple, spelling_variants(rows).collect())) == {
        ("gardens", None, "gardens", 10, 1, None), ("gardenss", "gardens", "gardens", 1, 1, 10)}
