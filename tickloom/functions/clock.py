"""UTC timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.defaults import DAY, MINUTE
from tickloom.functions.columns import ColumnOrName, as_column, int_divide

MICROS = 1_000_000
TIME_SCALE_FACTOR = 1000
_MAX_SCALABLE_MICROS = 291 * 365 * DAY * MICROS

# Regex fragments for an ISO-8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d++)?+"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def epoch_micros(timestamp: datetime) -> int:
    """Return microseconds since the Unix epoch. A naive ``datetime`` is treated as UTC."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (tz_aware - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime | int) -> Column:
    """Build a timestamp literal from a ``datetime`` or epoch microseconds."""
    return F.timestamp_micros(
        F.lit(epoch_micros(timestamp) if isinstance(timestamp, datetime) else timestamp)
    )


def is_before(timestamp: ColumnOrName, cutoff: datetime | int) -> Column:
    return as_column(timestamp) < timestamp_literal(cutoff)


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight UTC."""
    return F.pmod(period_number(timestamp, MINUTE), F.lit(DAY // MINUTE)).cast("int")


def plus_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS)


def to_scaled_time(timestamp: ColumnOrName) -> Column:
    """Rebase the timestamp to a 1900 epoch and scale it by ``TIME_SCALE_FACTOR``.

    Spark's watermarks start in 1970 and have millisecond precision. Scaling gives them microsecond
    precision from 1900 to 2190. Timestamps outside that range are clamped to its bounds.
    """
    micros_since_1900 = F.unix_micros(timestamp) - epoch_micros(datetime(1900, 1, 1))
    return F.timestamp_millis(
        F.greatest(F.lit(1), F.least(micros_since_1900, F.lit(_MAX_SCALABLE_MICROS)))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return int_divide(micros_between(start, end), MINUTE * MICROS)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other text.

    A plain cast would also accept just a year or a time of day, so the format is validated first.
    """
    text = as_column(text)
    normalized = (
        F.when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z"))
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_ZONE_PATTERN}\z"),
            F.regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")
