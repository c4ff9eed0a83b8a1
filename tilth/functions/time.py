"""Wall-clock timestamp helpers, independent of the session time zone and daylight saving."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    unix_micros,
    when,
    year,
)

# Timestamp format used in sensor messages.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: Column) -> Column:
    """Parse text that exactly matches ``TIMESTAMP_FORMAT``, returning null if it is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    date_parts = [year(timestamp), month(timestamp), day(timestamp)]
    return make_timestamp_ntz(*date_parts, hour(timestamp), lit(0), lit(0))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
    return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch


def from_utc_ntz(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC and convert it to a ``timestamp_ltz``."""
    return concat(timestamp.cast("string"), lit("Z")).cast("timestamp_ltz")
