import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqmatch.llm.language_model import NODES, WIDTH, ContextModel, score_texts, slice_of
from tests.llm.rows import DOCS, documents, odd_documents, prose


def tokens(text):
    return [w.lower() for w in (text or "").split()] + [""]


@pytest.mark.parametrize("head_words", [1 << 17, 20, 0])
def test_counts_equal_plain_sums(spark, head_words):
    """The base score does not depend on how many words are sent to the tasks."""
    rows = [(i, prose(i, i * 13 % 200) + f" Rare{i // 3} new{i}", "s") for i in range(90)] + [(90, None), (91, ""), (4, prose(4, 52))]
    docs = documents(spark, rows).withColumn("learn", F.col("doc_id") % 4 > 0)
    found = score_texts(docs, F.col("learn"), head_words=head_words)
    count = Counter(w for r in rows if r[0] % 4 for w in tokens(r[1]))
    total = sum(count.values())
    expected = sorted((i, len(tokens(t)), sum(w in count for w in tokens(t)),
                       sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens(t))) for i, t, *_ in rows)
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found.collect())
    assert found.first().train_tokens == total
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected])


def test_model_learns_word_order(spark):
    """On held-out texts whose words follow one another in a fixed order, context beats counts."""
    cycle = [f"w{i}" for i in range(40)]
    docs = documents(spark, [(i, " ".join((cycle * 4)[i % 40:i % 40 + 90])) for i in range(1500)])
    found = score_texts(docs, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.5 * found[1]
    assert found[0] < 0


def test_odd_rows(spark):
    odd = odd_documents(spark).withColumnsRenamed({"lang": "word", "source": "entry"})
    rows = score_texts(odd, F.lit(True)).collect()
    assert len(rows) == 12 and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(odd, F.lit(False)).where("n_known > 0 or score is null").count() == 0
    assert score_texts(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0


def test_context_predicts_rare_words(spark):
    """Each of 3,000 words is followed by one certain word, so context tells even the rarest of them."""
    follow = lambda i: f"w{i} x{i * 7 % 1500}"
    docs = documents(spark, [(i, " ".join(follow((i * 37 + k * 11) % 1500) for k in range(60))) for i in range(1500)])
    found = score_texts(docs, F.col("doc_id") % 5 > 0, slice_tokens=50_000)
    score, base = found.where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.7 * base


def test_model_grows_with_texts_and_slices_stay_even():
    tokens = np.random.default_rng(3).zipf(1.3, 400_000) % 5000
    hot = np.bincount(tokens, minlength=5000) > 20_000 // 8
    blocks = np.split(tokens, 40)
    dealt = np.concatenate([slice_of(b[1:-1], b[:-2], k, hot, 20) for k, b in enumerate(blocks)])
    assert np.bincount(dealt, minlength=20).max() < 2 * len(dealt) / 20
    size = lambda n: ContextModel(np.zeros((NODES, WIDTH), np.float32), n).weights.size
    assert size(4_000_000) >= 8 * size(400_000)
