import os
import random

import numpy as np

from seqmatch.llm.packing import best_fit_decreasing, encoding, pack_tokens
from tests.llm.rows import DOCS, documents, odd_documents, prose


def plain_best_fit(lengths, capacity):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(capacity - n)
    return free


def test_best_fit_equals_plain_search():
    rng = random.Random(2)
    for capacity in (1, 7, 64, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        rows = best_fit_decreasing(lengths, capacity)
        assert sorted(i for row in rows for i in row) == list(range(300))
        free = [capacity - sum(lengths[i] for i in row) for row in rows]
        assert min(free) >= 0 and sorted(free) == sorted(plain_best_fit(lengths, capacity))


def test_documents_come_back_whole(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        decoder = encoding(f.read())
    docs = documents(spark, [(i, prose(i, 1 + i * i % 700) + " é<|endoftext|>\n") for i in range(60)] + [(99, None), (98, "")])
    rows = pack_tokens(docs, row_tokens=128, pack_tokens=5000).collect()
    pieces = {}
    for row in rows:
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 128 and row.cu_seqlens[0] == 0
        for a, b, doc, at in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_offsets, strict=False):
            assert (positions[a:b] == np.arange(b - a)).all()
            pieces.setdefault(doc, []).append((at, ids[a:b].tolist()))
        assert (ids[row.cu_seqlens[-1]:] == decoder.n_vocab).all()
    for r in docs.collect():
        tokens = [t for _, part in sorted(pieces[r.doc_id]) for t in part]
        assert tokens.pop() == decoder.n_vocab and decoder.decode(tokens) == (r.text or "")


def test_odd_rows(spark):
    odd = odd_documents(spark).withColumnRenamed("lang", "input_ids")
    ends = [i for r in pack_tokens(odd).collect() for i in r.doc_ids]
    assert {None, 1, 2, 3, 4, 5, 6, 7, 8} == set(ends)
    assert pack_tokens(spark.createDataFrame([], DOCS)).count() == 0
