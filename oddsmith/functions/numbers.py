"""Numeric SQL expressions. Missing values are always null: NaN is converted to null on input."""

import math

# Approximate upper bound on the rounding error in sums of doubles that should cancel to zero.
FLOAT_TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def double(value: float) -> str:
    """Format a float as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one test excludes both."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Return the value, or null if it is NaN."""
    return f"nanvl({value}, NULL)"


def in_range_or_null(value: str, low: float, high: float) -> str:
    """Return the value if it is between ``low`` and ``high`` inclusive, otherwise null."""
    return f"IF({value} BETWEEN {low} AND {high}, {value}, NULL)"


def snap_to_zero(value: str, tolerance: float = FLOAT_TOLERANCE) -> str:
    """Set values within ``tolerance`` of 0 to exactly 0, so rounding error cannot affect the sign."""
    return f"IF(abs({value}) <= {double(tolerance)}, 0D, {value})"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double; null otherwise, e.g. for 'n/a', 'NaN' or '1d'."""
    number = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(number)}, NULL)"


def array_sum(values: str) -> str:
    """Sum a numeric array, returning 0 if it is empty."""
    return f"aggregate({values}, 0D, (total, item) -> total + item)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability with the logistic function."""
    return f"1 / (1 + exp(-({log_odds})))"


def surrogate_key(*columns: str) -> str:
    """Hash a row's natural key into a deterministic id that is stable across reruns.

    Ids start at 2^62 to avoid collisions with auto-increment ids.
    """
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), 2) + shiftleft(1L, 62)"
