import hashlib
import random

from pyspark.sql import functions as F

from seqmatch.llm.manifest import folded, manifest, record_digest, siblings, with_places
from tests.llm.rows import DOCS, documents, odd_documents

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root, and for each node the siblings along its path."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for k, place in enumerate(at):
            run = runs[place // 16]
            beside[k] += run[:place % 16] + run[place % 16 + 1:]
            at[k] = place // 16
        nodes = [sha("".join(r)) for r in runs]
    return nodes[0], beside


def test_equals_plain_tree(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-1000, 1 << 40), 700) + list(range(5000, 5300))
    sizes = {"lone": 1, "s16": 16, "s17": 17, None: 40, "é": 257, "big": 669}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i, f"Text {i}" if i % 7 else None, s) for i, s in zip(ids, sources, strict=True)]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in manifest(docs, record_digest(*FIELDS)).withColumns(
        {"back": folded("path", "leaf"), "wrong": folded("path", F.lit("00")), "beside": siblings("path")}).collect()}
    leaves = {r[0]: plain_leaf(tuple(r[c] for c in FIELDS)) for r in docs.collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        own = sorted(i for i, _, source in rows if source == s)
        trees[s] = (own, *plain_tree([leaves[i] for i in own]))
    root, tops = plain_tree([trees[s][1] for s in order])
    assert len(found) == len(rows)
    for s, top in zip(order, tops, strict=True):
        own, subroot, beside = trees[s]
        for i, near in zip(own, beside, strict=True):
            r = found[i]
            assert (r.leaf, r.subroot, r.root, r.back) == (leaves[i], subroot, root, root)
            assert r.beside == near + top and r.wrong != root


def test_places_count_smaller_keys(spark):
    rng = random.Random(2)
    keys = [rng.choice([rng.getrandbits(20), rng.getrandbits(63), -rng.getrandbits(63)]) for _ in range(3000)]
    rows = spark.createDataFrame([(str(k % 2), True, k) for k in keys + keys[:50]], "group string, known boolean, key long")
    order = {g: sorted({k for k in keys if k % 2 == g}) for g in (0, 1)}
    places = {k: i for g in order.values() for i, k in enumerate(g)}
    found = with_places(rows).collect()
    assert len(found) == 3050 and all(r.place == places[r.key] for r in found)


def test_odd_rows(spark):
    """Rows without ids, copies and different rows of one id all fold to the root."""
    odd = odd_documents(spark).withColumnRenamed("n_chars", "leaf").withColumn("path", F.lit("a clashing name"))
    fields = ["doc_id", "source", "lang", "leaf", "text"]
    found = manifest(odd, record_digest(*fields), keep=("text",)).withColumn("back", folded("path", "leaf")).collect()
    assert len(found) == odd.count() and len({r.root for r in found}) == 1 and all(r.back == r.root for r in found)
    assert sorted(r.leaf for r in found) == sorted(plain_leaf(tuple(r[c] for c in fields)) for r in odd.collect())
    again = manifest(odd.orderBy(F.rand(3)), record_digest(*fields))
    assert {r.root for r in again.collect()} == {r.root for r in found}
    assert manifest(spark.createDataFrame([], DOCS), record_digest(*FIELDS)).count() == 0
