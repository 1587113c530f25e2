import math
from collections import defaultdict

from pyspark.sql import functions as F

from seqmatch.llm.mixing import mix, mixed_documents
from tests.llm.rows import DOCS, documents, odd_documents, prose


def plain_targets(sizes, weights=(5, 2, 1), epochs=1.5):
    """Share by weight, stop at twice the size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = epochs * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def taken(found):
    return found.groupBy("entry").agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
                                      F.sum("words").alias("taken")).collect()


def test_targets_are_met_to_the_word(spark):
    rows = [(i, prose(i, 1 + i * 37 % 900), ["a", "B", "é", None, "z", "tiny"][i % 6] if i % 50 else "b") for i in range(400)]
    rows += [(1000, "only", "zz"), (1001, None, "void"), (7, rows[7][1], rows[7][2])]
    docs = documents(spark, rows)
    found = taken(mix(docs, block_words=64))
    source, sizes = {r[0]: r[2] for r in rows}, defaultdict(int)
    for r in found:
        sizes[source[r.doc_id]] += r.size
    target, total = plain_targets(sizes), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert r.size == len((dict((x[0], x[1]) for x in rows)[r.doc_id] or "").split())
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source[r.doc_id]]
        assert math.isclose(r.target, target[source[r.doc_id]], abs_tol=1e-6)
        total[source[r.doc_id]] += r.taken
    assert all(abs(total[s] - target[s]) <= 0.5 for s in target)
    again = taken(mix(docs.repartition(7), block_words=64))
    assert sorted((r.doc_id, r.size, r.taken) for r in again) == sorted((r.doc_id, r.size, r.taken) for r in found)


def test_every_stretch_holds_all_sources(spark):
    docs = documents(spark, [(i, prose(i, 300), "abc"[i % 3]) for i in range(300)])
    by_turn = mix(docs, block_words=50).where("words > 0").select("turn", "source_size", "target", "words").collect()
    early = [r for r in by_turn if r.turn < max(r.turn for r in by_turn) / 8]
    share = lambda rows: {t: sum(r.words for r in rows if r.target == t) / sum(r.words for r in rows)
                          for t in {r.target for r in by_turn}}
    assert all(abs(share(early)[t] - share(by_turn)[t]) < 0.02 for t in share(by_turn))


def test_documents_as_taken(spark):
    docs = documents(spark, [(i, " " * (i % 2) + prose(i, 100).replace(" ", "\n", 3), "ab"[i % 2]) for i in range(20)])
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = out.collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert abs(len(rows) * 100 - 3000) <= 100  # each source ends within half a document of its target


def test_odd_rows(spark):
    odd = odd_documents(spark).withColumnsRenamed({"lang": "size", "n_chars": "turn"})
    assert len(taken(mix(odd))) == odd.count()
    assert mixed_documents(odd).columns == odd.columns
    assert mix(spark.createDataFrame([], DOCS)).count() == 0
    assert mixed_documents(documents(spark, [(1, None), (2, "")])).count() == 0
