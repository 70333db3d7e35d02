"""Parsing of the top-level members of JSON objects whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches everything up to the next string, number or boolean member, then that value. Each match is
# anchored to the end of the previous one, so string contents are never mistaken for JSON syntax.
_NEXT_SCALAR_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*[-\dtf"]))*+:\s*)(?:{_STRING_PATTERN}|([-+.\w]++))'
_AMBIGUOUS_VALUE_PATTERN = r':\s*+(?:-0|-?\d++[.eE]|"(?:true|false)")'


def members(payload: Column) -> Column:
    """Parse the payload into a string map, keeping duplicate keys. Return null unless it is a single JSON object."""
    # Spark ignores trailing text after a complete value. Wrapping the payload in an array makes it a parse error.
    parsed = F.from_json(
        F.concat(F.lit("["), payload, F.lit(",{}]")),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed), lambda values: F.when(F.size(values) == 2, values[0])
    )[0]


def extract_raw_literals(payload: Column) -> Column:
    """Parse a valid object like ``members``, but keep numbers and booleans verbatim and replace strings with ``""``.

    Regular parsing normalizes ``1.50`` to ``1.5`` and cannot distinguish ``true`` from ``"true"``.
    """
    return F.from_json(
        F.regexp_replace(payload, _NEXT_SCALAR_PATTERN, '$1"$2"'), "map<string,string>"
    )


def has_unambiguous_literals(payload: Column) -> Column:
    """Check whether ``members`` is lossless: numbers parse verbatim, and only booleans yield true or false."""
    return ~(payload.contains("\\u00") | payload.rlike(_AMBIGUOUS_VALUE_PATTERN))


def lookup_value(key: Column, keys: str, values: str) -> Column:
    """Return the element of ``values`` at the first position of ``key`` in ``keys``, or null if not found."""
    return F.get(values, F.array_position(keys, key).cast("int") - 1)


def json_type(spelling: Column) -> Column:
    """Return the JSON type name of a value from ``extract_raw_literals``."""
    return (
        F.when(spelling.isNull(), "null")
        .when(spelling == "", "string")
        .when(spelling.isin("true", "false"), "boolean")
        .when(spelling.startswith("{"), "object")
        .when(spelling.startswith("["), "array")
        .otherwise("number")
    )
