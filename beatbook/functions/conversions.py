"""Conversions from source strings to typed values. Invalid input returns null.

Spark's casts are too permissive (``NaN``, ``1d``, ``2024``, time zones), so each is guarded by a check
for the formats that the warehouse allows. Surrounding spaces are ignored. Arguments are column names.

Keep these expressions short. Spark generates one Java method for all the conversions of a row, and the
JVM does not JIT-compile methods over 8,000 bytes, so exceeding that makes staging several times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)? *\z"
# Extreme exponents (0e99, 1e-999999999, 1e2147483647) overflow or stall decimal casts. The first two round to 0.
_DECIMAL_PATTERN = (
    rf"^(?![ +\-.0]*+[eE]){_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,5}})? *\z"
)
_ZERO_OR_UNDERFLOW_PATTERN = rf"^(?=[ +\-.0]*+[eE]|.*[eE]-){_NUMBER_PATTERN}"
# Fast path for common formats, which are cheaper to match and cannot overflow.
_SHORT_INTEGER_PATTERN = r"^\d{1,18}+\z"
_SHORT_DECIMAL_PATTERN = r"^-?+\d{1,18}+\.\d++\z"

_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
)

# Accepted boolean strings, in lower case.
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")


def to_text(column: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.expr(f"nullif({column}, '')")


def to_whole_number(column: str) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero: ``'012'`` is 12 and ``'3.5'`` is 4."""
    return F.expr(f"""CASE
            WHEN {column} RLIKE r'{_SHORT_INTEGER_PATTERN}' THEN bigint({column})
            WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(try_cast({column} AS decimal(38, 0)) AS bigint)
            WHEN {column} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN 0
        END""")


def to_double(column: str) -> Column:
    """Parse a decimal string as a finite double."""
    is_finite = f"{column} RLIKE r'{_NUMBER_PATTERN}' AND abs(double({column})) < double('Infinity')"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_SHORT_DECIMAL_PATTERN}' OR {is_finite} THEN double({column}) END"
    )


def to_boolean(column: str) -> Column:
    """Parse any of the accepted boolean strings, ignoring case."""
    map_entries = ", ".join(
        f"'{no}', false, '{yes}', true" for no, yes in zip(_FALSE_VALUES, _TRUE_VALUES)
    )
    return F.expr(f"try_element_at(map({map_entries}), lower(trim({column})))")


def to_timestamp(column: str) -> Column:
    """Parse a valid ISO date, with an optional time and no time zone, as ``timestamp_ntz``."""
    # Fast path: nearly all values look like 2024-03-09T21:30:00.000, which is far cheaper to detect without a regex.
    is_common_format = (
        f"octet_length({column}) = 23 AND endswith({column}, '.000') AND {column} > '0001'"
        f" AND instr({column}, '-') = 5 AND instr({column}, 'T') = 11"
    )
    return F.expr(
        f"CASE WHEN {is_common_format} OR {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS timestamp_ntz) END"
    )


def canonical(column: Column | str) -> Column:
    """Trim and upper-case a string, for comparing manually entered labels."""
    return F.upper(F.trim(column))
