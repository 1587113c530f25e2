"""Sequence files as DataFrames.

A sequence file is text: a ``>`` header line, then sequence lines (the FASTA
layout).  Files are handled as one row per file (``file_path``, ``content``),
whether they come from a table of delivered files or from a directory read
with ``spark.read.text(path, wholetext=True)``.  All parsing below is built
from Spark SQL expressions, so it runs inside the JVM, per row, with no shuffle
and no Python worker.

Parsing rules:

* lines split at LF and a trailing CR is dropped;
* a line starting with ``>`` opens a record, whose header is the rest of it;
* lines before the first ``>`` form a record with a null header, but only when
  one of them is not blank;
* a record's sequence is its other lines joined in order with all whitespace
  removed (case is kept here; staging upper-cases);
* ``seq_id`` is the file stem, or ``stem#1``, ``stem#2``, ... when the file
  holds several records;
* empty content gives no record, a header-only file an empty sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Java regex for any whitespace character, used to strip sequence text.
WHITESPACE = r"\s+"


def file_stem(path: Column | str) -> Column:
    """File name after the last '/', without its last extension.

    ``incoming/x/s 1+x.v2.fa`` gives ``s 1+x.v2``; ``007.txt`` gives the
    string ``007``.
    """
    path = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")


def id_stem(seq_id: Column | str) -> Column:
    """The file stem of a record id: ``stem#2`` gives ``stem``."""
    seq_id = F.col(seq_id) if isinstance(seq_id, str) else seq_id
    return F.regexp_replace(seq_id, r"#[0-9]+$", "")


def strip_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE, "")


def _normalised_content(content: Column) -> Column:
    # Drop the CR of every CRLF line end (and a CR ending the file).
    return F.regexp_replace(content, r"\r(?=\n|$)", "")


def _record_texts(content: Column | str) -> Column:
    """The file cut at its headers.

    Element 0 holds the lines before the first header, after an extra line
    break; each later element is one headed record: "header\\nline\\nline...".
    """
    content = F.col(content) if isinstance(content, str) else content
    return F.split(F.concat(F.lit("\n"), _normalised_content(content)), "\n>", -1)


def _is_headless(preamble: Column) -> Column:
    """Whether the lines before the first header form a record: 1 or 0."""
    return F.when(F.length(strip_whitespace(preamble)) > 0, 1).otherwise(0)


def record_count(content: Column | str) -> Column:
    """How many records :func:`parsed_records` finds in a file."""
    text = F.concat(F.lit("\n"), F.col(content) if isinstance(content, str) else content)
    without_headers = F.replace(text, F.lit("\n>"), F.lit(""))
    n_headers = ((F.octet_length(text) - F.octet_length(without_headers)) / 2).cast("int")
    return n_headers + _is_headless(F.substring_index(text, "\n>", 1))


def _headed(rec: Column) -> Column:
    sequence = F.when(F.instr(rec, "\n") > 0, F.substring(rec, F.instr(rec, "\n") + 1, F.length(rec))).otherwise(F.lit(""))
    return F.struct(F.substring_index(rec, "\n", 1).alias("header"), strip_whitespace(sequence).alias("sequence"))


def headed_record(text: Column) -> Column:
    """``header`` and ``sequence`` of one record's lines, without the ``>``."""
    return _headed(_normalised_content(text))


def parsed_records(content: Column | str) -> Column:
    """``array<struct<record_no:int, header:string, sequence:string>>`` of a file.

    The array is in file order; ``record_no`` counts from 0.  Empty content
    gives an empty array.
    """
    parts = _record_texts(content)
    preamble = strip_whitespace(F.get(parts, 0))
    headless = F.when(
        F.length(preamble) > 0,
        F.array(F.struct(F.lit(None).cast("string").alias("header"), preamble.alias("sequence"))),
    ).otherwise(F.array().cast("array<struct<header:string,sequence:string>>"))

    headed = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        _headed,
    )
    records = F.concat(headless, headed)
    return F.transform(
        records,
        lambda r, i: F.struct(
            i.cast("int").alias("record_no"), r["header"].alias("header"), r["sequence"].alias("sequence")
        ),
    )


def record_ids(stem: Column, n_records: Column, record_no: Column) -> Column:
    """``stem`` for a single-record file, else ``stem#n`` counted from 1."""
    return F.when(n_records == 1, stem).otherwise(F.concat(stem, F.lit("#"), (record_no + 1).cast("string")))


def records_from_files(files: DataFrame, path_col: str = "file_path", content_col: str = "content",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: ``seq_id, header, sequence, source_path`` plus ``keep`` columns.

    Each input row is parsed on its own, so repeated rows repeat their
    records.  The sequence keeps its case.
    """
    recs = files.select(
        *[F.col(c) for c in keep],
        F.col(path_col).alias("source_path"),
        parsed_records(F.col(content_col)).alias("_records"),
    ).select(
        *keep, "source_path", F.size("_records").alias("_n"), F.explode("_records").alias("_r")
    )
    return recs.select(
        record_ids(file_stem("source_path"), F.col("_n"), F.col("_r.record_no")).alias("seq_id"),
        F.col("_r.header").alias("header"),
        F.col("_r.sequence").alias("sequence"),
        "source_path",
        *keep,
    )


def lines_from_files(files: DataFrame, path_col: str = "file_path", content_col: str = "content") -> DataFrame:
    """Line view: one row per sequence line, headers and blank lines removed.

    ``line_no`` is the line's position in its file counted from 0, where
    header and blank lines count as positions.  ``seq_id`` is the id of the
    record the line belongs to, as in :func:`records_from_files`.
    """
    def part_lines(text: Column, part: Column) -> Column:
        return F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(
            part.alias("part"), ((part > 0) & (i == 0)).alias("is_header"), line.alias("text")))

    parts = files.select(F.col(path_col).alias("source_path"), _record_texts(content_col).alias("_parts"))
    lines = parts.select(
        "source_path", F.size("_parts").alias("_n"), _is_headless(F.get("_parts", F.lit(0))).alias("_headless"),
        # Position 0 is the line break put before the file.
        F.posexplode(F.flatten(F.transform("_parts", part_lines))).alias("_pos", "_line"))
    sequence = strip_whitespace(F.col("_line.text"))
    return lines.where(~F.col("_line.is_header") & (F.length(sequence) > 0)).select(
        record_ids(file_stem("source_path"), F.col("_n") - 1 + F.col("_headless"),
                   F.col("_line.part") - 1 + F.col("_headless")).alias("seq_id"),
        (F.col("_pos") - 1).alias("line_no"),
        sequence.alias("sequence"),
        "source_path",
    )


def decoded_path(url: Column | str) -> Column:
    """A file's path as it is named, from the URL by which Spark reports it."""
    return F.url_decode(F.regexp_replace(url, r"\+", "%2B"))


def path_below(spark: SparkSession, path: Column, folder: str) -> Column:
    """The part of a decoded ``path`` below ``folder``, which holds it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(jpath).toUri().getPath().rstrip("/")
    without_store = F.regexp_replace(path, r"^[^/:]+:(?://[^/]*)?", "")
    return F.substring(without_store, len(root) + 2, F.length(path))


def file_rows(text: DataFrame) -> DataFrame:
    """``file_path, arrived_at, content`` of files read whole by the text source, batch or stream.

    A file arrives when it was last modified.
    """
    return text.select(
        decoded_path("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def read_sequence_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read a directory of sequence files as ``file_path, arrived_at, content`` rows.

    One whole file per row, so the line order inside each file is kept.  The
    text source skips empty files and names starting with '_' or '.'.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return file_rows(reader.text(path, wholetext=True))
