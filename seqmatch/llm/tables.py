"""Shared-folder tables, row identity and text expressions of the corpus operators.

Intermediate results that are used more than once are written as Parquet
tables in the session's shared checkpoint folder, so a lost executor costs
one task's rerun and nothing is computed twice.  Each run writes under fresh
names and removes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmatch.plans.workspace import output_root

# Characters between words: everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{output_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``, with only ``columns`` if given."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def row_key(id_col: str, text_col: str) -> Column:
    """What tells the rows of a table of texts apart: 96 hashed bits of id and text, never null.

    Ids may be null or repeat; rows equal in both are copies of one document.
    """
    return F.struct(F.xxhash64(id_col, text_col).alias("a"), F.hash(text_col, id_col).alias("b"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    The built-in ``lower`` also changes letters such as É, so it serves only
    texts that are ASCII throughout.
    """
    return (F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, UPPER.lower()))
            .otherwise(F.lower(text)))


def alphanumeric_words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``: runs of letters, digits and non-ASCII characters.

    A null text has no words.
    """
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC), "")


def pick_rows(docs: DataFrame, picked: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs``, with all its columns, for each row of ``picked``.

    ``picked`` names rows by :func:`row_key` in its column ``row``; its other
    columns are added to the result.  Rows of ``docs`` with equal keys count
    as one.
    """
    return (docs.withColumn("row", row_key(id_col, text_col)).dropDuplicates(["row"])
            .join(picked, "row").drop("row"))


def word_rows(docs: DataFrame, ahead: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word of each text: ``row``, ``n_words``, ``pos`` and the words ``w0`` to ``w<ahead - 1>``.

    ``w0`` is the word at ``pos`` and the others follow it; past the end they are null.
    """
    words = docs.select(row_key(id_col, text_col).alias("row"), alphanumeric_words(F.col(text_col)).alias("words"))
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(ahead)]
    return (words.select("row", F.size("words").alias("n_words"), F.posexplode(F.arrays_zip(*shifted)).alias("pos", "w"))
            .select("row", "n_words", "pos", *[F.col("w").getField(f"w{k}").alias(f"w{k}") for k in range(ahead)]))
