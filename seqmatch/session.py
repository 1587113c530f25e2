"""Session helpers: settings the jobs are tuned for, and shipping this package to workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import seqmatch

# Settings the jobs assume: UTC timestamps, adaptive execution with skew
# handling, Arrow batches small enough that one batch is a few seconds of
# scoring, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
}

_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``seqmatch`` importable in Python workers of this context (once).

    Scoring runs Python kernels inside tasks; on a cluster the package may
    also be installed on every node, in which case this is harmless.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(seqmatch.__file__))
    staging = tempfile.mkdtemp(prefix="seqmatch-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "seqmatch"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="seqmatch")
    sc.addPyFile(archive)
    _shipped.add(key)


def builder(master: str = "local[*]", app_name: str = "seqmatch") -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b
