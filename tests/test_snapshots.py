from pyspark.sql import types as T

from seqmatch.functions.scoring import register_functions
from seqmatch.sources import snapshots

SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def test_interrupted_write_can_be_repeated(spark, tmp_path):
    """A version without its marker, as a stopped write leaves it, is neither read nor in the way."""
    path = str(tmp_path / "table")
    snapshots.write_next(spark.range(3), path)
    for name in ("v000002", "v000002-0badc0de"):
        (tmp_path / "table" / name).mkdir()
    assert snapshots.read_latest(spark, path, SCHEMA).count() == 3
    snapshots.write_next(spark.range(5), path)
    assert snapshots.read_latest(spark, path, SCHEMA).count() == 5


def test_versions_have_no_last_number(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "v999999"))
    for n in (3, 4):
        snapshots.write_next(spark.range(n), str(tmp_path))
        assert snapshots.read_latest(spark, str(tmp_path), SCHEMA).count() == n


def test_sql_scores_of_null_and_zero(spark):
    register_functions(spark)
    row = spark.sql("select pct_diff(null, 0), pct_diff(1, null), pct_diff(0, 0), pct_sim(null, 0), pct_diff(1, 4)").first()
    assert tuple(row) == (None, None, 0.0, None, 25.0)
