"""Column expressions: date handling that must not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimlens.functions.dates import calendar_date, event_time_utc_micros, utc_date

UTC = dt.timezone.utc
WALL = dt.datetime(2021, 3, 4, 5, 6, 7, 123456)
EXPECTED = int(WALL.replace(tzinfo=UTC).timestamp() * 1_000_000)


def _in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_event_time_of_every_date_like_type(spark):
    df = spark.createDataFrame(
        [(WALL, WALL.replace(tzinfo=UTC), WALL.date(), "2021-03-04 05:06:07.123456", "not a time")],
        "ntz timestamp_ntz, instant timestamp, day date, text string, junk string",
    )

    def micros():
        types = {f.name: f.dataType for f in df.schema.fields}
        row = df.select(*(event_time_utc_micros(F.col(c), types[c]).alias(c) for c in df.columns)).first()
        return row.asDict()

    for zone in ("UTC", "Asia/Kolkata", "America/Sao_Paulo"):
        got = _in_zone(spark, zone, micros)
        midnight = int(dt.datetime(2021, 3, 4, tzinfo=UTC).timestamp() * 1_000_000)
        assert got == {"ntz": EXPECTED, "instant": EXPECTED, "day": midnight, "text": EXPECTED, "junk": None}, zone


def test_calendar_dates_in_any_zone(spark):
    late_evening_utc = dt.datetime(2021, 3, 4, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 4, 23, 30), late_evening_utc, "2021-03-04T23:30:00")],
        "ntz timestamp_ntz, instant timestamp, text string",
    )

    def dates():
        types = {f.name: f.dataType for f in df.schema.fields}
        cols = [calendar_date(F.col(c), types[c]).alias(c) for c in df.columns]
        return df.select(*cols, utc_date(F.col("instant")).alias("utc")).first().asDict()

    for zone in ("UTC", "Pacific/Kiritimati"):
        got = _in_zone(spark, zone, dates)
        assert set(got.values()) == {dt.date(2021, 3, 4)}, zone
