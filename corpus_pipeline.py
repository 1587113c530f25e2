"""From raw documents to packed training rows, one operator at a time.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, in the columns of ``documents``; the last
returns packed token rows.  ``run`` applies them all, writing every step's
result as a Parquet table in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmatch.llm.decontaminate import item_windows, mark_leaks
from seqmatch.llm.mixing import mixed_documents
from seqmatch.llm.packing import pack_tokens
from seqmatch.llm.quality import fit_quality, quality_score
from seqmatch.llm.queries import GOOD_SCORE
from seqmatch.llm.simhash import simhash_components
from seqmatch.llm.tables import pick_rows, read_table, row_key, save
from seqmatch.session import ship_package


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score, learnt from all labels, reaches :data:`GOOD_SCORE`."""
    ship_package(spark)
    model = fit_quality(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))
    return docs.where(quality_score(model) >= GOOD_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    ship_package(spark)
    found = simhash_components(docs.withColumn("row", row_key("doc_id", "text")), keep=("row",))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = found.groupBy("component").agg(F.min_by("row", order).alias("row")).select("row")
    return pick_rows(docs, kept).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no window of words of any ``benchmark`` item."""
    windows = save(item_windows(read_table(spark, tables_dir, "benchmark")), "item-windows")
    clean = mark_leaks(docs, windows).where(F.coalesce(F.size("leaks"), F.lit(0)) <= 0)
    return clean.select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    ship_package(spark)
    return pack_tokens(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token packing", packed_rows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-").replace("/", "-"))
    return docs
