"""Skew handling for near-repeat counts: splits boxes that have too many rows for one task.

A box's rows are sorted along a Z-order curve and split into equal-sized chunks (the ``clump`` column), so each chunk
is compact in space and time. Pairs of chunks are then compared by their extents alone. Most pairs are either out of
range and pruned, or fully in range and counted from aggregates. Only the remaining pairs need a row-level comparison.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import sum_if
from beatbook.operators.combining import union_all
from beatbook.operators.numbering import add_row_numbers
from beatbook.storage.scratch import materialize

# Z-order resolution: bits per axis, and quantisation steps per search radius.
_Z_ORDER_BITS = 14
_STEPS_PER_RADIUS = 1024

# The extent of a single row.
_POINT_EXTENT_SQL = "named_struct('x0', x, 'x1', x, 'y0', y, 'y1', y, 't0', t, 't1', t)"


class DenseBoxSplit(NamedTuple):
    """``settled`` holds each incident's counts from chunks that are fully in range. ``meetings`` holds the rows that
    still need comparing, keyed by the incidents' chunk (``clump``) and the events' chunk (``partner``).
    """

    settled: DataFrame
    meetings: DataFrame


def split_dense_boxes(
    df: DataFrame, box_cols: Sequence[str], feet: int, micros: int, rows_per_task: int
) -> DenseBoxSplit:
    """Split each box into chunks of at most ``rows_per_task`` rows and pair up the chunks that may be in range.

    ``x``, ``y`` and ``t`` are relative to the row's box. Every row is an event; rows with an ``id`` are also
    query points.
    """
    z_ordered = add_row_numbers(
        df.withColumn("curve", _z_order_index(feet, micros)),
        [*box_cols, "curve", "x", "y", "t"],
        "place",
    )
    chunked_rows = z_ordered.withColumn(
        "clump", F.expr(f"place div {rows_per_task}")
    ).drop("curve", "place")
    extent = F.struct(
        *(
            bound_fn(axis).alias(f"{axis}{suffix}")
            for axis in "xyt"
            for suffix, bound_fn in enumerate((F.min, F.max))
        )
    )
    chunks = chunked_rows.groupBy(*box_cols, "clump").agg(
        extent.alias("own"), F.sum("weight").alias("size"), F.max("at").alias("last")
    )
    pairs = materialize(
        _find_candidate_pairs(materialize(chunks), box_cols, feet, micros)
    )
    incidents = chunked_rows.filter("id IS NOT NULL").drop("weight")

    totals = (
        pairs.filter("is_whole")
        .groupBy(*box_cols, "clump")
        .agg(
            F.sum("size").alias("forerunners"),
            sum_if(F.col("is_one_point"), "size").alias("same_point"),
            F.max("last").alias("last"),
        )
    )
    full_match_counts = incidents.join(totals, [*box_cols, "clump"], "left").fillna(
        0, ["forerunners", "same_point"]
    )

    partial_pairs = pairs.filter("NOT is_whole").select(
        *box_cols, "clump", "partner", "own", "other"
    )
    query_points = incidents.join(partial_pairs, [*box_cols, "clump"]).filter(
        _may_be_in_range_sql(_POINT_EXTENT_SQL, "other", feet, micros)
    )
    events = (
        chunked_rows.drop("id")
        .withColumnRenamed("clump", "partner")
        .join(partial_pairs, [*box_cols, "partner"])
    )
    return DenseBoxSplit(
        full_match_counts,
        union_all(
            [
                query_points,
                events.filter(
                    _may_be_in_range_sql("own", _POINT_EXTENT_SQL, feet, micros)
                ),
            ]
        ),
    )


def _z_order_index(feet: int, micros: int) -> Column:
    """Return a row's Z-order index. Rows replicated from adjacent boxes lie up to one search radius below zero."""
    quantised_coords = [
        f"(({axis} + {radius}) * {_STEPS_PER_RADIUS} div {radius})"
        for axis, radius in zip("xyt", (feet, feet, micros))
    ]
    interleaved_bits = (
        f"shiftleft({coord} & {1 << bit}, {2 * bit + axis})"
        for axis, coord in enumerate(quantised_coords)
        for bit in range(_Z_ORDER_BITS)
    )
    return F.expr(" | ".join(interleaved_bits))


def _find_candidate_pairs(
    chunks: DataFrame, box_cols: Sequence[str], feet: int, micros: int
) -> DataFrame:
    """Pair each chunk with those in its box that may hold prior events in range; ``is_whole`` flags full matches."""
    candidates = chunks.withColumnsRenamed({"clump": "partner", "own": "other"})
    max_squared_distance = " + ".join(
        f"power(greatest(own.{axis}1 - other.{axis}0, other.{axis}1 - own.{axis}0), 2)"
        for axis in "xy"
    )
    all_in_range = f"{max_squared_distance} <= {feet**2} AND other.t1 < own.t0 AND own.t1 - other.t0 <= {micros}"
    # Prior events at the same point are counted separately, so in a full match either all or none are co-located.
    is_full_match = f"{all_in_range} AND ({max_squared_distance} = 0 OR {_min_squared_distance_sql('own', 'other')} > 0)"
    pairs = (
        chunks.drop("size", "last")
        .join(candidates, list(box_cols))
        .filter(_may_be_in_range_sql("own", "other", feet, micros))
    )
    return pairs.selectExpr(
        "*",
        f"{is_full_match} AS is_whole",
        f"{max_squared_distance} = 0 AS is_one_point",
    )


def _min_squared_distance_sql(later: str, earlier: str) -> str:
    gaps = (
        f"greatest({later}.{axis}0 - {earlier}.{axis}1, {earlier}.{axis}0 - {later}.{axis}1, 0)"
        for axis in "xy"
    )
    return " + ".join(f"power({gap}, 2)" for gap in gaps)


def _may_be_in_range_sql(later: str, earlier: str, feet: int, micros: int) -> str:
    """Build a SQL predicate for whether the ``earlier`` extent may hold a prior event in range of the ``later`` one."""
    in_time_range = (
        f"{earlier}.t0 < {later}.t1 AND {later}.t0 - {earlier}.t1 <= {micros}"
    )
    return (
        f"{in_time_range} AND {_min_squared_distance_sql(later, earlier)} <= {feet**2}"
    )
