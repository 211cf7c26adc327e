"""Date and time arithmetic in UTC, independent of the session time zone.

An `instant` parameter is a TIMESTAMP, such as a broker or run time. A `wall` parameter is a
TIMESTAMP_NTZ (wall-clock time) interpreted as UTC, such as a sale's event time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Timestamps are 64-bit microsecond counts, which overflow slightly above this many seconds.
_MAX_EPOCH_SECONDS = 9.2e12


def instant_literal(moment: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP literal, treating naive datetimes as UTC."""
    aware_datetime = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(
        F.lit(
            (aware_datetime - datetime.fromtimestamp(0, UTC))
            // timedelta(microseconds=1)
        )
    )


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC, treating naive datetimes as UTC."""
    return to_utc_ntz(instant_literal(moment))


def interval_literal(duration: timedelta) -> Column:
    """Build an INTERVAL literal. Add it only to TIMESTAMP_NTZ: TIMESTAMP day arithmetic uses the session time zone."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a TIMESTAMP."""
    return to_utc_ntz(instant).cast("date")


def epoch_seconds(instant: Column) -> Column:
    """Convert a TIMESTAMP to epoch seconds, rounded to the nearest double."""
    return F.unix_micros(instant) / float(MICROS_PER_SECOND)


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ truncated to milliseconds; null if out of range."""
    millis = F.when(F.abs(seconds) < _MAX_EPOCH_SECONDS, (seconds * 1000).cast("long"))
    return F.timestamp_add("MILLISECOND", millis, _epoch_ntz())


def micros_between(start: Column, end: Column) -> Column:
    """Return `end - start` in microseconds for two TIMESTAMP_NTZ columns."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(wall: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return micros_between(_epoch_ntz(), wall)


def hour_start(wall: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(wall), wall.cast("date").cast("timestamp_ntz")
    )


def month_start(wall: Column) -> Column:
    """Return the first day of the month for a TIMESTAMP_NTZ or DATE."""
    return F.trunc(wall.cast("date"), "month")


def date_partition_columns(wall: Column) -> dict[str, Column]:
    """Derive the sales tables' partition columns (integer year, month and day) from a TIMESTAMP_NTZ or DATE."""
    return {"year": F.year(wall), "month": F.month(wall), "day": F.dayofmonth(wall)}


def padded_date_partition_columns(instant: Column) -> dict[str, Column]:
    """Derive the client zones' partition columns (zero-padded UTC year, month and day) from a TIMESTAMP."""
    return {
        name: F.lpad(date_part.cast("string"), 4 if name == "year" else 2, "0")
        for name, date_part in date_partition_columns(utc_date(instant)).items()
    }
