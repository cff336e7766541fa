"""Wall-clock time arithmetic that does not depend on the session's time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1)

_ISO_INSTANT_PATTERN = (
    r"\A(?!0000)(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)


def instant(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO date and time, dropping any UTC offset; return null if invalid."""
    return F.regexp_extract(text, _ISO_INSTANT_PATTERN, 1).try_cast("timestamp_ntz")


def local_time(utc_time: datetime, time_zone: str) -> Column:
    """Convert a UTC time to local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), instant(utc_time))


def epoch_day(time: Column) -> Column:
    """Convert a date or timestamp to days since the Unix epoch."""
    return F.unix_date(time.cast("date")).cast("bigint")


def epoch_hour(time: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return epoch_day(time) * 24 + F.hour(time)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return instant(EPOCH) + F.make_dt_interval(hours=hour.cast("int"))


def micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((time - instant(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("bigint")
