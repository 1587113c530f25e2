"""One job per corpus operator: ``job(spark, tables_dir) -> DataFrame`` over whole tables.

Each applies its operator with production settings to the ``documents``,
``embeddings`` or ``conversations`` table and returns one digest row per
input row, or the operator's own output where that is the result wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmatch.llm.chat import format_chats
from seqmatch.llm.decontaminate import contamination
from seqmatch.llm.embeddings import near_vectors
from seqmatch.llm.language_model import score_texts
from seqmatch.llm.licenses import scan_licenses
from seqmatch.llm.lines import drop_shared_lines
from seqmatch.llm.mixing import mix
from seqmatch.llm.packing import pack_tokens
from seqmatch.llm.pieces import decode_pieces, encode_pieces, model_bytes
from seqmatch.llm.quality import fit_quality, quality_score
from seqmatch.llm.simhash import simhash_components
from seqmatch.llm.tables import read_table
from seqmatch.session import ship_package

GOOD_SCORE = 0.7


def _held_out(folds: int) -> F.Column:
    """Whether a document is kept from learning: fold 2 of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fold."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(~_held_out(4))
    scored = docs.select("doc_id", _held_out(4).alias("held_out"),
                         quality_score(fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    ship_package(spark)
    found = simhash_components(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and a digest of which items."""
    found = contamination(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document: how many, where, and their labels."""
    found = scan_licenses(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["start"]).cast("long").alias("first_word"),
        F.array_max(exact["start"]).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, beside its source's target."""
    mixed = mix(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))
    return (mixed.groupBy("entry", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
            .drop("entry"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    ship_package(spark)
    return pack_tokens(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of those outside the held-out fold."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"]).withColumn("held_out", _held_out(7))
    return score_texts(docs, ~F.col("held_out"), keep=("held_out",))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding, compared within its label."""
    ship_package(spark)
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_shared_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its roles in order, as text for training."""
    ship_package(spark)
    return format_chats(read_table(spark, tables_dir, "conversations"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as sentence-piece ids and back: how many ids, and digests of ids and decoded text."""
    ship_package(spark)
    model = model_bytes()
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    encoded = docs.select("doc_id", encode_pieces("text", model).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"))
