"""UTC time arithmetic on `timestamp_ntz`, independent of the session time zone."""

import re
from datetime import UTC, datetime

from tramyard.functions.fields import literal

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Format specifier and SQL expression for each template token. Microseconds are not zero-padded.
_FORMAT_TOKENS = {
    "%Y": ("%04d", "year({0})"),
    "%m": ("%02d", "month({0})"),
    "%d": ("%02d", "day({0})"),
    "%H": ("%02d", "hour({0})"),
    "%M": ("%02d", "minute({0})"),
    "%S": ("%02d", "second({0})"),
    "%f": ("%d", "int(extract(SECOND FROM {0}) % 1 * 1000000)"),
}
_FORMAT_TOKEN_PATTERN = re.compile(f"({'|'.join(_FORMAT_TOKENS)})")


def utc_now() -> datetime:
    """Return the current system time as a naive UTC datetime, matching the stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to epoch seconds, truncating fractional seconds."""
    return f"bigint(CAST({timestamp} AS TIMESTAMP_NTZ) - {EPOCH})"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp."""
    return f"({EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def feed_time(header_time: str, earliest: int = MIN_EPOCH_SECONDS) -> str:
    """Convert a header time to a timestamp: the Unix epoch if missing, null if out of range."""
    seconds = f"coalesce({header_time}, 0)"
    return f"IF({seconds} BETWEEN {earliest} AND {MAX_EPOCH_SECONDS}, {from_epoch_seconds(seconds)}, NULL)"


def floor_to(seconds: str, step: int) -> str:
    """Round `seconds` down to a multiple of `step`."""
    return f"({seconds} - pmod({seconds}, {step}))"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + CAST(hour({timestamp}) AS INTERVAL HOUR))"


def hour_of_day(seconds: str) -> str:
    """Extract the hour of day (0 to 23) from epoch seconds."""
    return f"int(pmod({seconds}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"


def format_time_template(template: str, timestamp: str) -> str:
    """Format `timestamp` using `template`, which supports the tokens %Y %m %d %H %M %S %f."""
    exprs = []
    for token in _FORMAT_TOKEN_PATTERN.split(template):
        if token in _FORMAT_TOKENS:
            format_spec, value_expr = _FORMAT_TOKENS[token]
            exprs.append(
                f"format_string('{format_spec}', {value_expr.format(timestamp)})"
            )
        elif token:
            exprs.append(literal(token))
    return f"concat({', '.join(exprs)})"


def service_start(start_date: str, start_time: str) -> str:
    """Convert a `yyyyMMdd` date and an `H:MM:SS` time to epoch seconds. Hours may exceed 23.

    The result is null if either string is malformed or the date does not exist.
    """
    year, month, day = (
        f"int(substr({start_date}, {span}))" for span in ("1, 4", "5, 2", "7, 2")
    )
    midnight = epoch_seconds(f"try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0)")
    hours, minutes, seconds = (
        f"int(split_part({start_time}, ':', {n}))" for n in (1, 2, 3)
    )
    well_formed = (
        rf"{start_date} RLIKE r'^(?!0000)\d{{8}}\z' "
        rf"AND {start_time} RLIKE r'^\d\d?:[0-5]\d:[0-5]\d\z'"
    )
    return f"IF({well_formed}, {midnight} + {hours} * {SECONDS_PER_HOUR} + {minutes} * 60 + {seconds}, NULL)"
