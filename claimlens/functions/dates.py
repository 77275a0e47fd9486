"""Date and time expressions that do not depend on the session time zone.

Claim dates arrive as wall-clock ``timestamp_ntz``, product validity dates as
text, and ingestion times as UTC instants. These helpers turn each into a
calendar date or epoch value with built-in expressions only, so the results
are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

MICROS_PER_DAY = 86_400_000_000

# Text accepted as a date: yyyy-MM-dd, optionally followed by a blank or 'T' and a time of day, with or
# without seconds, fraction and zone.
_DATE_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)


def calendar_date(col: Column, dtype: DataType) -> Column:
    """Calendar date of a date-like column, NULL when it cannot be read.

    A date stays, a timestamp keeps its wall-clock date, and text of the form
    ``yyyy-MM-dd`` (optionally followed by a blank or ``T`` and a time) becomes
    that date. Anything else, including impossible dates, becomes NULL rather
    than failing the job.
    """
    if isinstance(dtype, DateType):
        return col
    if isinstance(dtype, TimestampNTZType):
        return col.cast("date")
    if isinstance(dtype, TimestampType):
        # The wall-clock date of an instant depends on a zone; use UTC.
        return utc_date(col)
    if isinstance(dtype, StringType):
        head = F.substring(col, 1, 10)
        return F.when(col.rlike(_DATE_TEXT), F.try_to_date(head, "yyyy-MM-dd"))
    return F.lit(None).cast("date")


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a ``timestamp`` (instant) column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def wall_clock_utc_micros(ntz: Column) -> Column:
    """Epoch microseconds of a wall-clock ``timestamp_ntz`` read as UTC."""
    day_micros = F.unix_date(ntz.cast("date")).cast("long") * F.lit(MICROS_PER_DAY)
    second_micros = (F.extract(F.lit("SECOND"), ntz) * F.lit(1_000_000)).cast("long")
    return (
        day_micros
        + F.hour(ntz).cast("long") * F.lit(3_600_000_000)
        + F.minute(ntz).cast("long") * F.lit(60_000_000)
        + second_micros
    )


def wall_clock_as_utc_instant(ntz: Column) -> Column:
    """A ``timestamp`` instant for a wall-clock ``timestamp_ntz`` read as UTC."""
    return F.timestamp_micros(wall_clock_utc_micros(ntz))


def event_time_utc_micros(col: Column, dtype: DataType) -> Column:
    """Epoch microseconds of an event time of any date-like type, wall clocks read as UTC.

    An instant keeps its own value; a wall-clock timestamp is read as UTC; a
    date is its midnight; text ``yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]`` is read as a
    UTC wall clock. Unreadable values become NULL.
    """
    if isinstance(dtype, TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, TimestampNTZType):
        return wall_clock_utc_micros(col)
    if isinstance(dtype, DateType):
        return F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY)
    if isinstance(dtype, StringType):
        return wall_clock_utc_micros(col.try_cast("timestamp_ntz"))
    return F.lit(None).cast("long")


def month_text(date_col: Column) -> Column:
    """``yyyy-MM`` text of a date; NULL stays NULL."""
    return F.date_format(date_col, "yyyy-MM")
