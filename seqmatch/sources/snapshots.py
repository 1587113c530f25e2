"""Versioned Parquet tables and per-batch logs on a shared file system.

A *snapshot table* is a directory of complete versions
(``v000001-<attempt>``, ...); writing adds the next version and readers take
the newest one that carries Spark's ``_SUCCESS`` marker, so a reader never sees
a half-written table, and an interrupted write can be repeated.

A *batch log* is a directory with one folder per committed stream batch
(``b<batch id>-<attempt>``).  Appending a batch that is already committed
does nothing, which makes replays after a restart exactly-once; a failed
attempt leaves a folder without a marker that readers skip.

Neither ever deletes or rewrites what is already there.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6,})(?:-[0-9a-f]+)?$")
_BATCH = re.compile(r"^b(\d{12,})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _committed_children(spark: SparkSession, path: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = pattern.match(name)
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((int(m.group(1)), f"{path.rstrip('/')}/{name}"))
    return sorted(found)


def versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and folder of every complete version at ``path``, in order."""
    return _committed_children(spark, path, _VERSION)


def latest(spark: SparkSession, path: str) -> str | None:
    """Newest complete version of the snapshot table at ``path``, if any."""
    found = versions(spark, path)
    return found[-1][1] if found else None


def next_folder(spark: SparkSession, path: str) -> str:
    """Folder to write the next version at ``path`` into, in a format of the caller's choice."""
    found = versions(spark, path)
    return f"{path.rstrip('/')}/v{found[-1][0] + 1 if found else 1:06d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, number: int, options: dict[str, str] | None = None) -> str:
    """Write ``df`` as version ``number`` at ``path``, with ``options`` of the Parquet writer."""
    target = f"{path.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**options or {}).parquet(target)
    return target


def write_next(df: DataFrame, path: str, options: dict[str, str] | None = None) -> str:
    """Write ``df`` as the next version of the snapshot table at ``path``."""
    found = versions(df.sparkSession, path)
    return write_version(df, path, found[-1][0] + 1 if found else 1, options)


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version with a declared schema, or an empty table."""
    snap = latest(spark, path)
    if snap is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snap)


class BatchLog:
    """Append-only, exactly-once log of stream batches at ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def committed(self, spark: SparkSession) -> dict[int, str]:
        out: dict[int, str] = {}
        for batch_id, folder in _committed_children(spark, self.path, _BATCH):
            out.setdefault(batch_id, folder)
        return out

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it is already committed; True when written."""
        if batch_id in self.committed(df.sparkSession):
            return False
        df.write.mode("errorifexists").parquet(f"{self.path}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        return True

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.committed(spark)[batch_id])

    def last_before(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame | None:
        """The last batch before ``batch_id``, or of all, if there is one."""
        earlier = [i for i in self.committed(spark) if batch_id is None or i < batch_id]
        return self.read_batch(spark, max(earlier)) if earlier else None

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches, with the number of each in ``batch``."""
        folders = list(self.committed(spark).values())
        number = F.regexp_extract("_metadata.file_path", r"/b(\d{12,})-[0-9a-f]+/[^/]*$", 1).cast("long")
        return spark.read.parquet(*folders).withColumn("batch", number)
