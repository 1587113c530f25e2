import os

import numpy as np
import pytest

from seqmatch.llm.embeddings import near_vectors


def plain_links(rows, threshold=0.93):
    """``n_links`` and smallest reachable id of each vector, by comparing all pairs."""
    x = {i: np.array(v, float) for i, v, label in rows
         if v is not None and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids, label = sorted(x), {r[0]: r[2] for r in rows}
    links = {r[0]: set() for r in rows}
    for i in ids:
        for j in ids:
            if i != j and label[i] == label[j] and len(x[i]) == len(x[j]):
                if x[i] @ x[j] / np.linalg.norm(x[i]) / np.linalg.norm(x[j]) >= threshold:
                    links[i].add(j)
    root = {}
    for i in sorted(links):
        todo = [i] if i not in root else []
        while todo:
            k = todo.pop()
            if k not in root:
                root[k] = i
                todo += links[k]
    return {i: (len(links[i]), root[i]) for i in links}


@pytest.mark.parametrize("cell_vectors, block_rows", [(1000, 2048), (1000, 7), (60, 16)])
def test_links_against_all_pairs(spark, cell_vectors, block_rows):
    rng = np.random.default_rng(1)
    rows, centre = [], rng.normal(size=(40, 16))
    for i in range(500):
        near = centre[i % 40] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])
        rows.append((i, [float(np.float32(v)) for v in near], i % 3))
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[3][1], None),
             (904, [1.0, None], 1), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1), (907, [], 1), (908, [1e30, 2e30], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(
        frame, cell_vectors=cell_vectors, block_rows=block_rows).collect()}
    expected = plain_links(rows)
    assert found.keys() == expected.keys()
    assert found == expected


def test_many_cells_and_empty_table(spark, small_tables):
    table = spark.read.parquet(os.path.join(small_tables, "embeddings.parquet"))
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, cell_vectors=20).collect()}
    assert found == plain_links(rows)
    assert near_vectors(table.limit(0)).count() == 0
