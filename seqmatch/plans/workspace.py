"""Where jobs read their inputs and write their tables.

Inputs are Parquet tables in one directory (``<dir>/<name>.parquet``).
Outputs - staging tables, matches, quarantine, stream checkpoints - go under
the session's checkpoint directory, which on a cluster is the shared folder
named by ``spark.checkpoint.dir``.  Each job run takes a fresh folder there,
so runs never overwrite one another and nothing written earlier is removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from seqmatch.session import ship_package

# Columns each job reads, so scans prune everything else.
TABLE_COLUMNS = {
    "ref_files": ["file_path", "content", "modified_at"],
    "ref_meta": ["ref_id", "label", "collected_on", "added_on", "location", "accession"],
    "sample_files": ["file_path", "site_code", "instrument_id", "run_id", "arrived_at", "content"],
    "sample_meta": ["sample_id", "site_code", "collected_on", "location", "specimen", "submitted_at"],
    "staged_lines": ["seq_id", "line_no", "sequence"],
    "record_files": ["file_path", "content"],
}


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder to write job tables into."""


def output_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    A cluster session must name one.  A ``local[...]`` session without one
    gets a fresh temporary folder, since there every task shares the
    driver's disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqmatch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


class Workspace:
    """A fresh output folder for one job run, plus the input tables' location."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, root: str | None = None):
        self.spark = spark
        ship_package(spark)
        self.tables_dir = tables_dir.rstrip("/")
        self.path = f"{root or output_root(spark)}/seqmatch/{job}-{uuid.uuid4().hex[:12]}"

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(f"{self.tables_dir}/{name}.parquet")
        return df.select(*(columns or TABLE_COLUMNS.get(name, df.columns)))
