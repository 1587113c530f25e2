import numpy as np
from pyspark.sql import functions as F

from seqmatch.llm.quality import FEATURES, fit_additive, fit_quality, quality_score, text_features
from tests.llm.rows import documents, odd_documents, prose


def test_pair_tables_learn_what_single_features_cannot():
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit_additive(x[:3000], y[:3000], bins=16)
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    alone = fit_additive(x[:3000], y[:3000], bins=16, n_pairs=0)
    assert ((alone.score(x[3000:]) > 0.5) == y[3000:]).mean() < 0.65


def test_held_out_accuracy_and_odd_rows(spark):
    """Prose is good; shouted and barred text, made up for the test, is not."""
    junk = lambda i: (prose(i, 80).upper() if i % 2 else " | ".join(prose(i, 80).split()))
    rows = [(i, prose(i, 80) if i % 3 else junk(i)) for i in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None), (999, 0)],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels)
    held = docs.where("doc_id >= 400").select("doc_id", quality_score(model).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 > 0) for r in held]) > 0.97
    assert model.score(np.array([text_features(None)])) == model.score(np.array([text_features("")]))
    odd = odd_documents(spark).withColumn("score", quality_score(model)).collect()
    assert len(odd) == 12 and all(0 <= r.score <= 1 for r in odd)


def test_without_labels_nothing_is_rejected(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = docs.select(quality_score(fit_quality(docs, labels)).alias("s")).agg(F.min("s")).first()[0]
    assert scores > 0.99
    assert fit_quality(docs.limit(0), labels).score(np.zeros((1, len(FEATURES)))) > 0.99
