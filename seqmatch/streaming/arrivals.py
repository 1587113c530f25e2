"""Sample files arriving from sequencers, handled with Structured Streaming.

Deliveries land as Parquet files of delivery rows (``file_path, site_code,
instrument_id, run_id, arrived_at, content``) in a landing directory.  A file
stream with a declared schema reads them, a few files per trigger.

Every trigger parses its deliveries and scores the valid records against the
panel.  Streaming state then tells which records became current and which
ceased to be (see :mod:`seqmatch.streaming.current`), by the same rules as batch
staging: the latest delivery of each file, then the latest record of each id.
Results follow from these changes, so a corrected upload takes back what the
earlier one gave, whatever order the files arrive in, and the final tables
equal the batch jobs over the same rows.

State and log go by the stream's checkpoint: a restart neither loses nor
repeats a delivery.  State grows with the number of files; for many, let the
session keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqmatch.operators import matching
from seqmatch.operators.panel import PanelMembers
from seqmatch.sources import snapshots
from seqmatch.sources.files import file_rows
from seqmatch.sources.staging import delivery_records, merge_deliveries
from seqmatch.streaming.current import Lowest, Tally, current_changes, current_of

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("instrument_id", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of delivery rows, ``max_files_per_trigger`` files per trigger."""
    return (spark.readStream.schema(DELIVERY_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def sequence_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming delivery rows of raw sequence files, each one delivery, as they land in a directory.

    Raw files name no site, instrument or run.
    """
    text = (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", True).text(landing_dir, wholetext=True))
    rows = file_rows(text)
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in DELIVERY_SCHEMA.fields])


def scored_records(deliveries: DataFrame, members: PanelMembers, all_scores: bool = False) -> DataFrame:
    """Records of a stream of deliveries, scored if valid: the closest member, or with ``all_scores`` every one.

    A delivery without records gives one row with a null ``seq_id``.
    """
    tasks = 2 * deliveries.sparkSession.sparkContext.defaultParallelism
    recs = delivery_records(deliveries.repartition(tasks, "file_path", "arrived_at"), ("site_code",))
    score = matching.with_panel_scores if all_scores else matching.with_best_score
    scored = score(recs.withColumn("_to_score", F.when(F.col("valid"), F.col("sequence"))), members, seq_col="_to_score")
    return scored.select("file_path", "arrived_at", "site_code", "empty_file", "seq_id", "length", "valid",
                         "scores")


def matches_view(current: DataFrame) -> DataFrame:
    """Matches of the current valid records, with the arrival of the delivery behind each."""
    scored = current.where("valid").withColumnRenamed("seq_id", "sample_id")
    return matching.classify(scored, keep=("arrived_at",))


def quarantine_view(current: DataFrame) -> DataFrame:
    """Current empty files and invalid records, with the reason."""
    bad = current.where("empty_file or (seq_id is not null and not valid)")
    return bad.select("file_path", "seq_id", "arrived_at", F.when(F.col("empty_file"), "empty_file")
                      .when(F.col("length") == 0, "empty_sequence").otherwise("bad_characters").alias("reason"))


@dataclass(frozen=True)
class ResultTable:
    """A result of the stream.

    ``read`` makes it from the current rows, when asked; or, where ``parts``
    are kept up with every trigger, from these by name.
    """

    read: Callable[..., DataFrame]
    parts: dict[str, Tally | Lowest] = field(default_factory=dict)
    all_scores: bool = False


class ArrivalsJob:
    """A checkpointed stream of deliveries into a log of changes, and result tables kept up from it.

    The work of a trigger follows its own deliveries: it appends their changes
    to the log and adds them to the small tables under ``<out_dir>/<name>``.
    Earlier batches are neither read nor written again.
    """

    def __init__(self, members: PanelMembers, out_dir: str, tables: dict[str, ResultTable] | None = None):
        self.members, self.out_dir, self.tables = members, out_dir.rstrip("/"), dict(tables or {})
        self.log = snapshots.BatchLog(f"{self.out_dir}/changes")

    def _part(self, table: str, part: str) -> snapshots.BatchLog:
        return snapshots.BatchLog(f"{self.out_dir}/{table}/{part}")

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.log.append(batch, batch_id)
        changes = self.log.read_batch(spark, batch_id)
        for name, table in self.tables.items():
            for part, kept in table.parts.items():
                log = self._part(name, part)
                before = log.last_before(spark, batch_id)
                log.append(kept.step(before, changes, lambda: self.current(spark)), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """Rows of the log that count now."""
        return current_of(self.log.read(spark))

    def table(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """A result table as of the latest trigger."""
        table = self.tables[name]
        if not self.log.committed(spark):
            return spark.createDataFrame([], schema)
        parts = {part: self._part(name, part).last_before(spark) for part in table.parts}
        return table.read(**parts) if parts else table.read(self.current(spark))

    def start(self, deliveries: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream and return at once; the caller owns the query handle."""
        rows = scored_records(deliveries, self.members, any(t.all_scores for t in self.tables.values()))
        writer = (current_changes(rows).writeStream.outputMode("update").foreachBatch(self._batch)
                  .option("checkpointLocation", checkpoint))
        return (writer.trigger(**trigger) if trigger else writer).start()


def start_staging_stream(deliveries: DataFrame, staging_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Merge every trigger's deliveries into the staging table at ``staging_path``.

    Per id the later arrival wins (see :func:`merge_deliveries`); replaying
    a batch after a restart merges the same rows again, which changes
    nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(batch.sparkSession, staging_path, batch)

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_novel_alerts(deliveries: DataFrame, members: PanelMembers, sink_dir: str, checkpoint: str,
                       threshold: float = 5.0, trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per delivered record whose best match is over ``threshold`` percent.

    Superseded deliveries alert too.  Exact repeats of a delivery are dropped
    before scoring by streaming de-duplication, whose state keeps only paths
    and arrivals.  The Parquet sink commits each batch once, so the alerts survive
    restarts exactly once.
    """
    recs = delivery_records(deliveries.dropDuplicates(["file_path", "arrived_at"]), ("site_code",)).where("valid")
    scored = matching.with_panel_scores(recs, members)
    best = F.get(F.col("scores"), 0)
    alerts = scored.where(F.size("scores") > 0).select(
        F.col("seq_id").alias("sample_id"), "file_path", "arrived_at",
        best["ref_id"].alias("ref_id"), best["pct_diff"].alias("pct_diff"), "site_code",
    ).where(F.col("pct_diff") > threshold)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_dir))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
