"""CSV record parsing with strict RFC 4180 quoting.

Spark's CSV reader tolerates malformed quotes and maps columns by position. The loader must reject
malformed files and map columns by each file's header, so records are validated and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


def is_record(text: Column) -> Column:
    """Check whether the text is exactly one well-formed CSV record."""
    return text.rlike(rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")


def field_count(record: Column) -> Column:
    """Return the number of fields, or null if the text is not exactly one well-formed record."""
    without_quoted_text = F.regexp_replace(record, '"[^"]*+"', "")
    return F.when(is_record(record), F.size(F.split(without_quoted_text, ",")))


def split_record(record: Column) -> Column:
    """Split a well-formed record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, unquote)
