import numpy as np

import corpus_pipeline
from tests.llm.rows import DOCS, documents, odd_documents, prose


def write_tables(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    """Shouted junk, a copy and a leak of a benchmark item, all made up, disappear; the rest stays."""
    rows = [(i, prose(i, 120).upper() if i % 4 == 0 else prose(i, 120), f"s{i % 3}") for i in range(200)]
    item = prose(900, 20)
    rows += [(1001, rows[1][1], "s0"), (1002, prose(901, 60) + " " + item, "s1")]
    write_tables(spark, tmp_path, documents(spark, rows), [(i, int(i % 4 > 0), 0) for i in range(200)], [(1, item)])
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = {i for i in range(200) if i % 4} | {1001, 1002}
    assert kept["quality classifier"] == good
    assert kept["near duplicates"] == good - {1001}
    assert kept["benchmark decontamination"] == good - {1001, 1002}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {i for r in packed.collect() for i in r.doc_ids} == kept["source mixing"]
    assert len(np.frombuffer(packed.first().input_ids, "<u2")) == 2048


def test_odd_and_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path / "odd", odd_documents(spark), [(1, None, None), (None, 1, 0)], [(None, None)])
    assert corpus_pipeline.run(spark, str(tmp_path / "odd")).count() > 0
    write_tables(spark, tmp_path / "none", spark.createDataFrame([], DOCS), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
