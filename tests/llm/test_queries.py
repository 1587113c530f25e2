"""The corpus jobs against plain versions over whole small tables: folds, digests and texts of numbers."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from seqmatch.llm import queries
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = {"b2": prose(500, 14), "b10": "Amber; window garden", "b3": None, "b4": "...", "b5": prose(501, 30)}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents with near copies, benchmark passages and licence lines, and their texts by id."""
    rows = [(i, prose(i, 5 + i * 7 % 90), [None, "a", "b", "ç"][i % 4]) for i in range(60)]
    rows += [(100 + i, prose(7, 300) + " tail" * (i % 2), "a") for i in range(6)]
    rows += [(200, f"{prose(8, 9)} {ITEMS['b2']} {prose(9, 9)}", "b"), (201, "An AMBER window, garden: amber window garden", "b"),
             (202, "See the MIT License, or (GNU General Public License) cc-by mit license", "b"), (203, None, "a"), (204, "", None)]
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}


def by_id(table):
    rows = table.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def plain_fingerprint(text):
    words = spaced(text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, tables):
    folder, texts, _ = tables
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:  # smallest id among neighbours, until nothing changes
        new = {i: min(component[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == component:
            break
        component = new
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in texts}


def test_benchmark_leaks(spark, tables):
    folder, texts, _ = tables
    found = by_id(queries.benchmark_leaks(spark, folder))
    for i, text in texts.items():
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for item, passage in ITEMS.items():
            item_words = WORD.findall(lower(passage))
            size = min(10, len(item_words))
            windows = {tuple(item_words[k:k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(found[i])[:6] == (i, len(words), len(hit), len(items), digest, bool(hit))
    assert found[200].contaminated and found[201].n_hit == 6


def test_license_spans(spark, tables):
    folder, texts, _ = tables
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = by_id(queries.license_spans(spark, folder))
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        spots = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        starts, labels = [s[0] for s in spots], sorted({s[1] for s in spots})
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(spots), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[202].n_base == 4


def test_mixed_words(spark, tables):
    folder, texts, sources = tables
    size = {i: len(spaced(t)) for i, t in texts.items()}
    totals = Counter()
    for i, n in size.items():
        totals[sources[i]] += n
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(totals.values())
    while free:  # sources that would pass twice their size stop there, and the others share the rest
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * totals[s]}
        target |= {s: 2.0 * totals[s] for s in full} if full else share
        left -= sum(2 * totals[s] for s in full)
        free = free - full if full else set()
    found, taken = by_id(queries.mixed_words(spark, folder)), Counter()
    for i, row in found.items():
        taken[sources[i]] += row.taken
        assert (row.size, row.source_size) == (size[i], totals[sources[i]]) and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(target[sources[i]])
    assert found.keys() == texts.keys() and all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_folds_and_base_scores(spark, tables):
    folder, texts, _ = tables
    fold = lambda i, n: zlib.crc32(str(i).encode()) % n == 2
    tokens = {i: [*spaced(t), ""] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if not fold(i, 7) for w in ws)
    total = sum(counts.values())
    for i, row in by_id(queries.language_scores(spark, folder)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            fold(i, 7), len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    quality = by_id(queries.document_quality(spark, folder))
    assert quality.keys() == texts.keys()
    assert all(r.held_out == fold(i, 4) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for i, r in quality.items())
