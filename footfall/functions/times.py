"""Log timestamp and epoch-second helpers, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MINUTE = 60
HOUR = 3600
DAY = 86400

# ISO-8601 with seconds, up to six fractional digits and a required UTC offset of at most 18 hours.
_LOG_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def parse_log_timestamp(text: Column) -> Column:
    """Parse a log timestamp, returning null if it is malformed or the date does not exist."""
    return F.when(text.rlike(_LOG_TIMESTAMP_PATTERN), text.try_cast(TimestampType()))


def log_seconds(text: Column) -> Column:
    """Parse a log timestamp to epoch seconds, applying the offset and truncating the fraction."""
    return F.unix_seconds(parse_log_timestamp(text))


def floor_to_multiple(value: Column | str, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(width))


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        (floor_to_multiple(epoch_seconds, DAY) / DAY).cast("int")
    )
