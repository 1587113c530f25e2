import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from seqmatch.llm.components import connected_components
from seqmatch.llm.simhash import fingerprint, link_fingerprints, simhash_components
from seqmatch.operators import components
from tests.llm.rows import DOCS, documents, odd_documents, prose


def plain_fingerprint(text, width=4):
    words = [w.lower() for w in (text or "").split()]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id reachable, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_fingerprint_equals_plain_version(spark):
    texts = [None, "", "one", "One two", "a b c d", "a b  c\td\ne", prose(5, 300), prose(6, 40_000)]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert fingerprint("a B c d") == fingerprint("a b c d") == spark.range(1).select(
        F.xxhash64(F.lit("a b c d"))).first()[0] % 2 ** 64


def test_components_equal_all_pairs(spark):
    """Chains, dense groups and lone fingerprints; small blocks force the split of crowded cells."""
    rng = random.Random(3)
    prints = {}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 15, 40])):
            prints[len(prints)] = value
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                value ^= 1 << bit
    signed = {i: int(np.uint64(v).view(np.int64)) for i, v in prints.items()}
    for max_bits, block in ((4, 4096), (4, 8), (0, 8), (7, 16)):
        frame = spark.createDataFrame([(v,) for v in set(signed.values())], "fp long")
        found = connected_components(link_fingerprints(frame, max_bits, block))
        component = {r.node: r.component for r in found.collect()}
        expected = plain_components(prints, max_bits)
        groups = {}
        for i, v in signed.items():
            groups.setdefault(component.get(v, v), set()).add(expected[i])
        assert all(len(g) == 1 for g in groups.values())
        assert len(groups) == len(set(expected.values()))


def test_long_chain_is_one_component(spark):
    edges = spark.range(0, 3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.orderBy(F.hash("a")))
    assert found.select("component").distinct().collect() == [(0,)]
    assert found.count() == 3001


def test_documents_with_copies_and_odd_rows(spark):
    base = prose(9, 400)
    near = base.replace("river", "stream", 1)
    docs = documents(spark, [(20, base), (10, base), (30, near), (40, prose(10, 400)), (15, None), (12, "")])
    rows = {r.doc_id: r for r in simhash_components(docs).collect()}
    assert rows[10].component_id == rows[20].component_id == 10
    linked = (plain_fingerprint(base) ^ plain_fingerprint(near)).bit_count() <= 4
    assert rows[30].component_id == (10 if linked else 30)
    assert rows[40].component_id == 40
    assert rows[15].component_id == rows[12].component_id == 12

    near = documents(spark, [(None, base), (None, base.replace("river", "stream", 1)), (None, prose(10, 400))])
    bits = [plain_fingerprint(r.text) for r in near.collect()]
    groups = {r.component for r in simhash_components(near).collect()}  # known also where no row has an id
    assert len(groups) == (2 if (bits[0] ^ bits[1]).bit_count() <= 4 else 3)

    odd = odd_documents(spark)
    found = simhash_components(odd.withColumn("fp", F.lit("a clashing name")))
    assert found.count() == odd.count()
    assert {r.component_id for r in found.where("doc_id in (1, 2, 3)").collect()} == {1}
    assert simhash_components(spark.createDataFrame([], DOCS)).count() == 0


def test_cells_and_edges_are_never_broadcast(spark):
    prints = spark.range(100).select(F.col("id").alias("fp"))
    assert "Broadcast" not in link_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.localCheckpoint()

    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")
    found = components.connected_components(edges, keep)
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)}
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)
