"""Staging delivered sample files as one Parquet row per sample.

Deliveries arrive as rows of ``file_path, arrived_at, content, ...``.  The same
file can be delivered again: as an exact repeat, or as a corrected re-upload
with new content and a later ``arrived_at``.  Staging keeps each file's latest
delivery, parses it into records, and keeps one row per ``seq_id``: the later
``arrived_at``, then the larger ``source_path``.

Which delivery holds each id's record is settled on paths, arrivals and record
counts alone.  The text then moves once, and copies are combined map-side
first: a file delivered a million times collapses to one row per map task before
anything moves.

The staging table on disk comes in two forms.  :func:`write_staged` writes a
snapshot of staged rows, for tables that are made anew each time.  A table
that deliveries are merged into (:func:`write_staging`, :func:`merge_deliveries`)
holds the records of all deliveries in parts: a merge adds a part with its own
deliveries, and what is current is settled when the table is read.
:func:`compact_staging` writes that down once, so that later reads begin there.
Neither form ever changes a folder that is complete, so a reader sees a whole
table and a failed write leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqmatch.sources import snapshots
from seqmatch.sources.files import file_stem, parsed_records, record_count, record_ids, records_from_files

# Letters a staged sequence may hold to be matched: the four bases, U, N and
# the IUPAC ambiguity codes.
VALID_LETTERS = "ACGTUNRYKMSWBDHV"

STAGED_SCHEMA = T.StructType([
    T.StructField("seq_id", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("n_ambiguous", T.LongType()),
    T.StructField("valid", T.BooleanType()),
])
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]


def current_record_counts(deliveries: DataFrame) -> DataFrame:
    """Latest delivery of each file and its number of records: ``file_path, arrived_at, n_records``.

    Rows equal in ``file_path`` and ``arrived_at`` are copies, so the choice
    among them does not matter.
    """
    counts = deliveries.select("file_path", "arrived_at", record_count("content").alias("n_records"))
    return counts.groupBy("file_path").agg(
        F.max_by("n_records", "arrived_at").alias("n_records"), F.max("arrived_at").alias("arrived_at"))


def current_ids(deliveries: DataFrame) -> DataFrame:
    """The delivery that holds each id's current record: ``seq_id, source_path, arrived_at, n_records``."""
    n = F.col("n_records")
    numbered = current_record_counts(deliveries).where(n > 0).select(
        F.col("file_path").alias("source_path"), "arrived_at", "n_records",
        F.explode(F.sequence(F.lit(0), n - 1)).alias("record_no"))
    return latest_per_id(numbered.select(
        record_ids(file_stem("source_path"), n, F.col("record_no")).alias("seq_id"), "source_path", "arrived_at",
        "n_records"))


def sequence_flags(sequence: Column) -> list[Column]:
    """``length``, ``n_ambiguous`` and ``valid`` of an upper-case sequence."""
    length = F.length(sequence).cast("long")
    return [
        length.alias("length"),
        F.length(F.regexp_replace(sequence, "[ACGT]+", "")).cast("long").alias("n_ambiguous"),
        ((length > 0) & F.coalesce(sequence.rlike(f"^[{VALID_LETTERS}]+$"), F.lit(False))).alias("valid"),
    ]


def staged_records(files: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Parse files (``file_path, arrived_at, content``) into staged record rows.

    Every record is kept, including repeats of an id across files; see
    :func:`latest_per_id` for the one-row-per-id reduction.
    """
    extra = list(extra)
    recs = records_from_files(files, keep=("arrived_at", *extra))
    seq = F.upper(F.col("sequence"))
    return recs.select(
        "seq_id", "header", seq.alias("sequence"), "source_path", "arrived_at",
        *sequence_flags(seq), *extra,
    )


def latest_per_id(records: DataFrame, key: str = "seq_id") -> DataFrame:
    """One row per ``key``: later ``arrived_at``, then larger ``source_path``."""
    others = [c for c in records.columns if c != key]
    best = records.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct("arrived_at", "source_path")).alias("_best")
    )
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def stage_samples(deliveries: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Staged samples: current files, parsed, upper-cased, one row per ``seq_id``.

    ``extra`` names delivery columns (such as ``site_code``) to carry along.
    """
    extra = list(extra)
    ids = current_ids(deliveries).groupBy(F.col("source_path").alias("file_path"), "arrived_at").agg(
        # Null when every record of the file is current, as almost always.
        F.when(F.count(F.lit(1)) < F.max("n_records"), F.collect_list("seq_id")).alias("_ids"))
    # Copies combine before the shuffle, and the join finds them partitioned by its key.
    once = deliveries.groupBy("file_path", "arrived_at").agg(*[F.first(c).alias(c) for c in ("content", *extra)])
    records = staged_records(once.join(ids, ["file_path", "arrived_at"]), ("_ids", *extra))
    return records.where(F.col("_ids").isNull() | F.array_contains("_ids", F.col("seq_id"))).drop("_ids")


# ---------------------------------------------------------------------------
# Staging table on disk


def _write_part(rows: DataFrame, path: str) -> str:
    """The next folder at ``path``, in which a search for few ids reads few row groups."""
    return snapshots.write_next(rows.sortWithinPartitions("seq_id"), path, {"parquet.bloom.filter.enabled#seq_id": "true"})


def write_staged(staged: DataFrame, path: str) -> str:
    """Write ``staged`` as the next snapshot of the table at ``path``; returns it."""
    return _write_part(staged.select(*STAGED_COLUMNS), path)


def with_ids(rows: DataFrame, ids: Iterable[str]) -> DataFrame:
    """``rows`` whose ``seq_id`` is one of ``ids``, found by Parquet's own filters."""
    wanted, found = sorted({str(i) for i in ids}), F.lit(False)
    for at in range(0, len(wanted), 10):  # Spark looks up single values in Parquet only from short lists
        found = found | F.col("seq_id").isin(wanted[at:at + 10])
    return rows.where(found)


def read_staged(spark: SparkSession, path: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Current rows of the staging table at ``path``, of either form, optionally only ``ids``.

    Ids compare as exact strings (``007`` stays ``007``); the declared
    schema keeps Spark from inferring anything.  Unknown ids give nothing and
    repeated ids one row.
    """
    merged = _delivered(spark, path)
    if merged is None:
        staged = snapshots.read_latest(spark, path, STAGED_SCHEMA)
        return staged if ids is None else with_ids(staged, ids)
    if ids is None:
        return staged_from_records(merged)
    # A file's later delivery may lack the id, so all rows of the files that ever had it count.
    ids = list(ids)
    files = with_ids(merged, ids).select("file_path").distinct()
    return with_ids(staged_from_records(merged.join(files, "file_path", "left_semi")), ids)


# Records of deliveries.  A delivery without any has one row, which supersedes the file's earlier records.
FILE_STATE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("empty_file", T.BooleanType()),
    T.StructField("seq_id", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("n_ambiguous", T.LongType()),
    T.StructField("valid", T.BooleanType()),
])


def delivery_records(deliveries: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Each delivery's records, or one marker row (null ``seq_id``) when it has none.

    A per-row projection, so it works on batch and streaming input alike.
    """
    extra = list(extra)
    parsed = deliveries.select(
        "file_path", "arrived_at", *extra,
        (F.col("content") == "").alias("empty_file"),
        parsed_records("content").alias("_recs"))
    rows = parsed.select("*", F.explode_outer("_recs").alias("_r"))
    seq = F.upper(F.col("_r.sequence"))
    return rows.select(
        "file_path", "arrived_at", *extra, "empty_file",
        F.when(F.col("_r").isNotNull(),
               record_ids(file_stem("file_path"), F.size("_recs"), F.col("_r.record_no"))).alias("seq_id"),
        F.col("_r.header").alias("header"),
        seq.alias("sequence"),
        *sequence_flags(seq))


def current_file_records(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery only (repeats once).

    The latest arrival per file is a partial aggregate joined back on
    (file, arrival), so a file delivered a million times never lands whole
    in one task.
    """
    once = rows.dropDuplicates(["file_path", "arrived_at", "seq_id"])
    latest = rows.groupBy("file_path").agg(F.max("arrived_at").alias("_latest"))
    return once.join(latest, (once["file_path"] == latest["file_path"])
                     & (once["arrived_at"] == latest["_latest"]), "left_semi")


def staged_from_records(rows: DataFrame) -> DataFrame:
    """Staged rows, one per id, from the records of any deliveries.

    Which record is current is settled on names and times; the text moves once.
    """
    delivery = ["file_path", "arrived_at"]
    seen = rows.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    current = rows.select(*delivery, "seq_id").where("seq_id is not null").distinct().join(seen, delivery, "left_semi")
    winners = current.groupBy("seq_id").agg(F.max(F.struct("arrived_at", "file_path")).alias("_w")).select(
        "seq_id", "_w.file_path", "_w.arrived_at")
    key = ["seq_id", *delivery]
    once = rows.groupBy(*key).agg(*[F.first(c).alias(c) for c in rows.columns if c not in key])
    return once.join(winners, key).withColumnRenamed("file_path", "source_path").select(*STAGED_COLUMNS)


def _parts_path(path: str) -> str:
    return f"{path.rstrip('/')}/deliveries"


def _delivered(spark: SparkSession, path: str) -> DataFrame | None:
    """Records of all deliveries that may still count, or None if none were ever merged."""
    compacted = snapshots.versions(spark, f"{_parts_path(path)}/compacted")[-1:]
    since = compacted[0][0] if compacted else 0
    folders = [f for _, f in compacted] + [f for n, f in snapshots.versions(spark, _parts_path(path)) if n > since]
    return spark.read.schema(FILE_STATE_SCHEMA).parquet(*folders) if folders else None


def merge_deliveries(spark: SparkSession, path: str, deliveries: DataFrame) -> str:
    """Merge newly arrived deliveries into the staging table at ``path``; returns the new part.

    Only their own records are written, and nothing of the table is read.  A
    newer delivery of a file replaces that file's earlier records - so when a
    corrected upload splits, merges or empties a file, its stale ids give
    way.  Then per id the later ``arrived_at`` wins, then the larger
    ``source_path``.  The table equals staging all deliveries at once, in any
    order of arrival, and merging the same ones again changes nothing.
    """
    return _write_part(delivery_records(deliveries).select(*FILE_STATE_SCHEMA.names), _parts_path(path))


def write_staging(deliveries: DataFrame, path: str) -> str:
    """Begin the staging table at ``path`` with ``deliveries``."""
    return merge_deliveries(deliveries.sparkSession, path, deliveries)


def compact_staging(spark: SparkSession, path: str) -> None:
    """Write down each file's current records once, so that reads needn't settle all parts again.

    The parts stay as they are.  Merges may go on meanwhile.
    """
    parts = snapshots.versions(spark, _parts_path(path))
    rows = _delivered(spark, path)
    if rows is not None:
        state = current_file_records(rows).select(*FILE_STATE_SCHEMA.names)
        snapshots.write_version(state.sortWithinPartitions("seq_id"), f"{_parts_path(path)}/compacted", parts[-1][0])


def merge_staged(spark: SparkSession, path: str, arrivals: DataFrame) -> str:
    """Upsert staged rows of new deliveries into the table at ``path``.

    A row replaces the stored one for its ``seq_id`` only when its
    ``arrived_at`` is later, or equal with a larger ``source_path``; new ids
    are inserted and nothing is deleted.  Replaying the same arrivals writes
    an identical snapshot.  Returns the new snapshot's path.
    """
    current = read_staged(spark, path)
    merged = latest_per_id(current.unionByName(arrivals.select(*STAGED_COLUMNS)))
    return write_staged(merged, path)
