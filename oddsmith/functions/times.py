"""Date and timestamp SQL expressions. Days are in UTC regardless of the session time zone."""

from datetime import date

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE

# The supported timestamp range in Unix seconds: 0001-01-01 to 9999-12-31T23:59:59.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_FULL_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?{_TIMEZONE_PATTERN}$"
)
_PARTIAL_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN})(?:[T ](\d{{2}}:\d{{2}})(:\d{{2}}(?:\.\d+)?)?({_TIMEZONE_PATTERN})?)?$"


def _floor_micros(ts: str, step_micros: int) -> str:
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {step_micros}))"


def floor_to_minutes(ts: str, minutes: int) -> str:
    """Round a timestamp down to the start of its ``minutes`` interval, aligned to midnight UTC."""
    return f"timestamp_micros({_floor_micros(ts, minutes * MICROS_PER_MINUTE)})"


def utc_day(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    midnight_micros = _floor_micros(ts, MICROS_PER_DAY)
    return f"date_from_unix_date(int({midnight_micros} DIV {MICROS_PER_DAY}))"


def utc_midnight(day: str) -> str:
    """Return the timestamp at the start of a UTC date."""
    return f"timestamp_micros(unix_date({day}) * {MICROS_PER_DAY})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return f"({micros_between(start, end)} DIV {MICROS_PER_DAY})"


def from_unix_seconds(seconds: str) -> str:
    """Convert Unix seconds to a timestamp; null if missing, not finite or out of range."""
    return (
        f"IF({seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND},"
        f" timestamp_micros(bigint(rint({seconds} * 1e6))), NULL)"
    )


def parse_date(text: str) -> str:
    """Parse a yyyy-MM-dd string as a date; null if invalid."""
    return f"IF({text} RLIKE r'^{_DATE_PATTERN}$', try_cast({text} AS date), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp; null if invalid. Time and zone default to midnight and UTC."""

    def extract_group(group: int, default: str) -> str:
        return f"nvl(nullif(regexp_extract({text}, r'{_PARTIAL_TIMESTAMP_PATTERN}', {group}), ''), {default})"

    day = extract_group(1, "NULL")
    hour_minute = extract_group(2, "'00:00'")
    seconds = extract_group(3, "':00'")
    zone = extract_group(4, "'Z'")
    normalised = f"concat({day}, 'T', {hour_minute}, {seconds}, {zone})"
    return f"try_cast(IF({text} RLIKE r'{_FULL_TIMESTAMP_PATTERN}', {text}, {normalised}) AS timestamp)"


def period_label(day: str, freq: str) -> str:
    """Label a date by day (D), week starting Monday (W), month (M), quarter (Q) or year (Y)."""
    monday = f"date_sub({day}, weekday({day}))"
    labels = {
        "D": f"string({day})",
        "W": f"concat({monday}, '/', date_add({monday}, 6))",
        "M": f"left(string({day}), 7)",
        "Q": f"concat(year({day}), 'Q', quarter({day}))",
        "Y": f"string(year({day}))",
    }
    if freq not in labels:
        raise ValueError(f"freq must be one of {', '.join(labels)}, not {freq!r}")
    return labels[freq]


def in_date_range(ts: str, start_date: date | None, end_date: date | None) -> str:
    """Check that a timestamp is in an inclusive UTC date range; supports predicate pushdown."""
    lower_bound = (
        start_date and f"{ts} >= TIMESTAMP '{start_date.isoformat()} 00:00:00Z'"
    )
    upper_bound = (
        end_date and f"{ts} <= TIMESTAMP '{end_date.isoformat()} 23:59:59.999999Z'"
    )
    return f"{lower_bound or 'true'} AND {upper_bound or 'true'}"
