"""Impute missing area fields from the nearest location that matches an incident's non-null ones."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.keys import AREA, all_not_null, location_key
from beatbook.storage.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000

# A nearest-neighbour query is identified by a partial area key and coordinates.
_QUERY_KEY = ["known", "latitude", "longitude"]


def fill_from_nearest(
    staged: DataFrame, locations: DataFrame, candidates_per_row: int = 1_000
) -> DataFrame:
    """Find the nearest matching centroid for each geocoded row missing its district, area or ward.

    Locations are indexed by every partial area key, so an equi-join finds the candidates that match a
    row's non-null fields. Candidates are batched into arrays of about ``candidates_per_row`` and searched
    in place, once per distinct query, to avoid producing one row per pair.
    """
    incomplete = materialize(
        staged.filter(
            ~all_not_null(*AREA) & all_not_null("latitude", "longitude")
        ).select("id", F.array(*AREA).alias("known"), "latitude", "longitude")
    )
    matches = _find_nearest_candidates(
        incomplete.select(*_QUERY_KEY).distinct(),
        materialize(_batch_candidates(locations, candidates_per_row)),
    )
    distance_m = (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.expr("if(nearest.chord > 2, 1, nearest.chord / 2)"))
    )
    return (
        incomplete.join(matches, _QUERY_KEY, "left")
        .withColumns(
            {column: F.col("nearest.area")[index] for index, column in enumerate(AREA)}
        )
        .select(
            "id",
            "latitude",
            "longitude",
            F.when(all_not_null(*AREA), location_key()).alias("location_key"),
            *AREA,
            F.round(distance_m).cast("bigint").alias("distance_m"),
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
        )
    )


def _find_nearest_candidates(
    queries: DataFrame, candidate_batches: DataFrame
) -> DataFrame:
    """Return the ``nearest`` candidate and the number of ``candidates`` for each query."""

    def score_candidate(candidate: Column) -> Column:
        deltas = [
            candidate.direction[axis] - F.col("direction")[axis] for axis in range(3)
        ]
        return F.struct(
            F.sqrt(sum(delta * delta for delta in deltas)).alias("chord"),
            candidate.area.alias("area"),
        )

    return (
        queries.withColumn("direction", _unit_vector("latitude", "longitude"))
        .join(candidate_batches, "known")
        .withColumn("nearest", F.array_min(F.transform("pack", score_candidate)))
        .select(*_QUERY_KEY, "nearest", F.size("pack").alias("candidates"))
        .groupBy(*_QUERY_KEY)
        .agg(F.min("nearest").alias("nearest"), F.sum("candidates").alias("candidates"))
    )


def _unit_vector(latitude: str, longitude: str) -> Column:
    """Convert coordinates to a 3D unit vector. Chord lengths preserve the order of great-circle distances."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.array(
        F.cos(lat_rad) * F.cos(lon_rad), F.cos(lat_rad) * F.sin(lon_rad), F.sin(lat_rad)
    )


def _batch_candidates(locations: DataFrame, batch_size: int) -> DataFrame:
    partial_keys = (
        F.array(
            *(
                F.when(F.lit(is_known), F.col(column))
                for column, is_known in zip(AREA, mask)
            )
        )
        for mask in itertools.product((False, True), repeat=len(AREA))
        if not all(mask)
    )
    candidate = F.struct(
        F.array(*AREA).alias("area"),
        _unit_vector("avg_latitude", "avg_longitude").alias("direction"),
    )
    keyed_candidates = locations.filter(
        all_not_null("avg_latitude", "avg_longitude")
    ).select(
        F.explode(F.array(*partial_keys)).alias("known"), candidate.alias("candidate")
    )
    batch_counts = keyed_candidates.groupBy("known").agg(
        F.ceil(F.count("*") / batch_size).alias("packs")
    )
    return (
        keyed_candidates.join(batch_counts, "known")
        .groupBy("known", F.pmod(F.xxhash64("candidate.area"), "packs"))
        .agg(F.collect_list("candidate").alias("pack"))
        .select("known", "pack")
    )
