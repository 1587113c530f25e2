"""UTC dates of instants do not follow the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from seqmatch.functions.dates import utc_date


def test_utc_date_ignores_session_zone(spark):
    instant = dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_date("ts").alias("utc"), F.to_date("ts").alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.utc == dt.date(2024, 1, 1) and row.local == dt.date(2023, 12, 31)
