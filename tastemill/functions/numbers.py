"""SQL expressions for numeric parsing and fixed-point similarity scores."""

from __future__ import annotations

# Similarities are ranked and summed as integers scaled by 1e9, so sums do not depend on row order.
FIXED_POINT_SCALE = 10**9
# Values that differ by more than this cannot tie in fixed point.
TIE_TOLERANCE = 2 / FIXED_POINT_SCALE

# Matches a decimal string, capturing the integer digits, the fractional digits and the exponent.
DECIMAL_PATTERN = (
    r"\A *[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *\z"
)
# Fast path for the common index formats, which need no further validation.
PLAIN_INDEX_PATTERN = r"\A[0-9]++(?:\.0)?\z"


def to_fixed_point(numerator: str, denominator: str) -> str:
    """Convert a quotient to fixed point, rounding half up. Scales before dividing so that exact halves stay exact."""
    return f"floor(({numerator}) * {FIXED_POINT_SCALE}D / ({denominator}) + 0.5D)"


def from_fixed_point(scaled_value: str) -> str:
    return f"({scaled_value}) / {FIXED_POINT_SCALE}D"


def power_of_two_bucket(count: str) -> str:
    """Round ``count`` down to a power of two, or to 0 if it is null or not positive."""
    return f"if({count} > 0, shiftleft(1L, length(bin({count})) - 1), 0L)"


def parse_weight(text: str) -> str:
    """Parse a decimal string as a finite, non-negative double. Invalid values become null."""
    value = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}' AND {value} >= 0 AND {value} < double('inf'), abs({value}), NULL)"


def parse_index(text: str) -> str:
    """Parse a decimal string such as ``12``, ``12.0`` or ``1.2E1`` as an int index. Invalid values become null.

    The integer check inspects the digits, because casting to double would lose a very small fractional part.
    """
    integer, fraction, exponent = (
        f"regexp_extract({text}, r'{DECIMAL_PATTERN}', {group})" for group in (1, 2, 3)
    )
    num_digits = f"length(trim(TRAILING '0' FROM concat({integer}, {fraction})))"
    is_integer = f"{num_digits} <= greatest(length({integer}) + coalesce(try_cast({exponent} AS double), 0), 0)"
    return f"""CASE WHEN {text} RLIKE r'{PLAIN_INDEX_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS int)
                    WHEN {is_integer} THEN try_cast({parse_weight(text)} AS int) END"""
