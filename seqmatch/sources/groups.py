"""Samples as sequence files, one folder per group, for tools that read such files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqmatch.sources.files import parsed_records
from seqmatch.sources.snapshots import latest, next_folder

FILE_SAMPLES = 2000


def write_group_folders(samples: DataFrame, path: str, file_samples: int = FILE_SAMPLES) -> str:
    """Write rows of ``ref_id, sample_id, sequence`` as files in folders ``ref_id=<id>``; returns the folder of all.

    Every call writes a whole new version below ``path``, which readers take
    once it is complete.  Samples are dealt out in order of group and id, so a
    large group is written by many tasks and a small one as a single file.
    """
    target = next_folder(samples.sparkSession, path)
    text = F.concat(F.lit(">"), F.col("sample_id"), F.lit("\n"), F.col("sequence"))
    tasks = max(1, math.ceil(samples.count() / file_samples))
    (samples.repartitionByRange(tasks, "ref_id", "sample_id").select("ref_id", text.alias("value"))
     .write.partitionBy("ref_id").option("maxRecordsPerFile", file_samples).mode("errorifexists").text(target))
    return target


def read_group_folders(spark: SparkSession, path: str) -> DataFrame:
    """``ref_id, sample_id, sequence`` from the newest complete version that :func:`write_group_folders` wrote."""
    folder = latest(spark, path)
    if folder is None:
        return spark.createDataFrame([], "ref_id string, sample_id string, sequence string")
    # The schema keeps ids such as 007 from being read as numbers.
    files = spark.read.schema("value string, ref_id string").text(folder, wholetext=True)
    return files.select("ref_id", F.explode(parsed_records("value")).alias("r")).select(
        "ref_id", F.col("r.header").alias("sample_id"), "r.sequence")
