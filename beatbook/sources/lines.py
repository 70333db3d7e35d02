"""File deliveries as DataFrames with one row per CSV record, read from the landing folder or its archive.

Each row has the delivery key and the record's text in ``line``. ``line_no`` is the line number used for
reporting, and ``position`` is the line's 1-based index within its delivery, where 1 is the header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.csv_text import field_count, is_record, split_record
from beatbook.operators.ordered_groups import OrderedGroups
from beatbook.sources.landing import DELIVERY_KEY, LandingFolder
from beatbook.storage.scratch import materialize


def path_matches(pattern: str) -> Column:
    """Return whether the entire ``file_path`` matches the regular expression."""
    return F.col("file_path").rlike(rf"(?d)^(?:{pattern})\z")


def extract_headers(archive: DataFrame) -> DataFrame:
    """Return each archived delivery's ``header`` and its line number, ``header_no``."""
    return archive.groupBy(*DELIVERY_KEY).agg(
        F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no")
    )


def with_positions(archive: DataFrame) -> DataFrame:
    """Add each line's 1-based ``position``, since archived line numbers may start anywhere and have gaps."""
    ordered_groups = OrderedGroups(
        DELIVERY_KEY, "line_no", slice_of=F.shiftright("line_no", 16)
    )
    return ordered_groups.with_running_total(archive, F.lit(1), "position")


def restore_archive(archive: DataFrame, landing: LandingFolder) -> None:
    """Write archived deliveries back to a landing folder.

    Once written to a file, a malformed line could parse as two records, or merge with another malformed
    line. Such lines get a suffix that is invalid in any quoting state, so the delivery stays malformed.
    """

    def mark_if_malformed(column: str) -> Column:
        return F.when(is_record(F.col(column)), F.col(column)).otherwise(
            F.concat(column, F.lit(' ("broken")'))
        )

    headers = materialize(
        extract_headers(archive).withColumn("header", mark_if_malformed("header"))
    )
    lines = archive.join(headers, list(DELIVERY_KEY))
    landing.deliver_bundle(
        lines.withColumn(
            "line",
            F.when(F.col("line_no") > F.col("header_no"), mark_if_malformed("line")),
        )
    )


def inspect_deliveries(lines: DataFrame) -> DataFrame:
    """Return each delivery's ``header``, ``record_lines``, ``first_bad_line`` and content ``fingerprint``.

    A line is malformed if it is not exactly one CSV record, its field count differs from the header's, or it
    is a part file's header that differs from the other parts'. Lines are aggregated by field count first,
    which avoids joining them to their header and lets many tasks validate a large file in parallel.
    """
    is_header = F.col("position") == 1
    line_stats = lines.groupBy(
        *DELIVERY_KEY,
        field_count(F.col("line")).alias("fields"),
        F.when(is_header, F.col("line")).alias("header"),
    ).agg(
        F.min("line_no").cast("bigint").alias("line_no"),
        F.count_if(~is_header).alias("records"),
        F.bit_xor(F.when(~is_header, F.xxhash64("position", "line"))).alias("content"),
    )
    header_struct = F.when(F.col("header").isNotNull(), F.struct("header", "fields"))
    is_malformed = F.expr(
        "fields IS NULL OR fields != model.fields OR header != model.header"
    )
    return (
        line_stats.withColumn(
            "model", F.min(header_struct).over(Window.partitionBy(*DELIVERY_KEY))
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.min("header").alias("header"),
            F.sum("records").alias("record_lines"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
            F.xxhash64(F.min("header"), F.bit_xor("content")).alias("fingerprint"),
        )
    )


def read_fields(
    lines: DataFrame, headers: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return the delivery key, header and requested fields for each record of the deliveries in ``headers``.

    Fields are resolved by name from each delivery's header, never by position. Missing and empty fields are null.
    """
    field_indexes = F.transform(
        F.lit(list(field_names)),
        lambda name: F.array_position("columns", name).cast("int") - 1,
    )
    layouts = headers.withColumn("columns", split_record(F.col("header"))).select(
        *DELIVERY_KEY, "header", field_indexes.alias("places")
    )
    field_exprs = (
        f"nullif(get(cells, get(places, {index})), '') AS `{name}`"
        for index, name in enumerate(field_names)
    )
    return (
        lines.filter("position > 1")
        .join(layouts, list(DELIVERY_KEY))
        .withColumn("cells", split_record(F.col("line")))
        .selectExpr(*DELIVERY_KEY, "header", *field_exprs)
    )
