"""UTC wall-clock times become the instants they name, whatever the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardiolens.functions.timeutil import utc_instant


def test_utc_instant_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 8, 0, 0, 123456),)], "t timestamp_ntz")
        seconds = df.select(F.unix_micros(utc_instant(F.col("t"))).alias("us")).first().us
        want = dt.datetime(2026, 3, 1, 8, 0, 0, 123456, tzinfo=dt.timezone.utc)
        assert seconds == int(want.timestamp()) * 1_000_000 + 123456
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
