"""K-means clustering of beats by their crime category distribution.

Spark ML's k-means depends on partitioning and may stop before converging. This implementation initialises and
iterates several runs together, with one aggregation over all beats per iteration, until the best run converges.
Initial centroids are sampled by hash and shares are summed as decimals, so the result is deterministic.
"""

import itertools
import json
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.keys import all_not_null
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.storage.scratch import materialize

_NUM_RUNS = 16
_CONVERGENCE_TOLERANCE = 1e-9


def build_beat_profiles(
    current: DataFrame, rules: OffenseRules = DEFAULT_RULES
) -> DataFrame:
    """Return each beat's ``incidents`` and ``profile``: the share of unlisted categories, then of each listed one."""
    category_indices = range(len(rules.categories) + 1)
    shares_sql = ", ".join(
        f"count_if(kind = {index}) / count(*)" for index in category_indices
    )
    return (
        current.filter(all_not_null("beat", "crime_category"))
        .withColumn(
            "kind", F.array_position(F.lit(rules.categories), F.upper("crime_category"))
        )
        .groupBy("beat")
        .agg(F.count("*").alias("incidents"), F.expr(f"array({shares_sql}) AS profile"))
    )


def segment_profiles(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each beat a ``segment``, numbered in order of minimum beat, and its ``distance`` to the centroid."""
    profiles = materialize(profiles)
    run_centroids = _init_centroids(profiles, num_segments)
    if not run_centroids:
        return profiles.selectExpr(
            "beat", "incidents", "1L AS segment", "0D AS distance"
        )
    while True:
        costs, new_centroids = zip(*_run_kmeans_step(profiles, run_centroids))
        best_run, *other_runs = np.argsort(costs, kind="stable")
        if (
            np.abs(new_centroids[best_run] - run_centroids[best_run]).max()
            < _CONVERGENCE_TOLERANCE
        ):
            assignments = _assign_nearest_centroids(profiles, [run_centroids[best_run]])
            return assignments.select(
                "beat", "incidents", "segment", F.sqrt("square").alias("distance")
            )
        # Drop the highest-cost run after each iteration.
        run_centroids = [new_centroids[run] for run in (best_run, *other_runs[:-1])]


def _assign_nearest_centroids(
    profiles: DataFrame, run_centroids: list[np.ndarray]
) -> DataFrame:
    """Return a row per beat and ``run`` with the nearest centroid (``segment``) and squared distance (``square``)."""
    centroids = F.from_json(
        F.lit(json.dumps([run.tolist() for run in run_centroids])),
        "array<array<array<double>>>",
    )
    sq_distance = "aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    nearest = f"array_min(transform(means, (mean, i) -> struct({sq_distance} AS square, i + 1L AS segment)))"
    return profiles.select(
        "*", F.posexplode(centroids).alias("run", "means")
    ).selectExpr("*", f"inline(array({nearest}))")


def _init_centroids(profiles: DataFrame, num_segments: int) -> list[np.ndarray]:
    """Sample each run's centroids by squared distance (k-means++), stopping early if every beat matches a centroid."""
    runs, beats = [], profiles.withColumns(
        {"run": F.explode(F.lit(list(range(_NUM_RUNS)))), "square": F.lit(1.0)}
    )
    for step in range(num_segments):
        uniform = (
            F.pmod(F.xxhash64("beat", "run", F.lit(step)), F.lit(2**52)) + 0.5
        ) / 2**52
        # Weighted sampling: the minimum exponential key selects a beat in proportion to its squared distance.
        sample = F.min(F.struct(-F.log(uniform) / F.col("square"), "profile"))[
            "profile"
        ]
        seeds = [
            profile
            for _, profile in sorted(
                beats.filter("square > 0").groupBy("run").agg(sample).collect()
            )
        ]
        if not seeds:
            break
        runs = [
            np.vstack([*centroids, seed])
            for centroids, seed in zip(runs or [()] * _NUM_RUNS, seeds, strict=True)
        ]
        beats = _assign_nearest_centroids(profiles, runs)
    return runs


def _run_kmeans_step(
    profiles: DataFrame, run_centroids: list[np.ndarray]
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each run's sum of squared distances and its updated centroids, ordered by each cluster's minimum beat."""

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(28, 20)")).cast("double")

    num_segments, num_features = run_centroids[0].shape
    cluster_stats = (
        _assign_nearest_centroids(profiles, run_centroids)
        .groupBy("run", "segment")
        .agg(
            F.min("beat").alias("least"),
            exact_sum(F.col("square")).alias("cost"),
            F.array(
                *(
                    exact_sum(F.col("profile")[index]) / F.count("*")
                    for index in range(num_features)
                )
            ).alias("mean"),
            F.max(F.struct("square", "profile")).alias("worst"),
        )
    )
    sorted_rows = sorted(cluster_stats.collect(), key=lambda row: (row.run, row.least))
    for _, run_rows in itertools.groupby(sorted_rows, key=lambda row: row.run):
        clusters = list(run_rows)
        # Reseed empty clusters with the beat farthest from its assigned centroid.
        reseeded = [max(row.worst for row in clusters).profile] * (
            num_segments - len(clusters)
        )
        yield sum(row.cost for row in clusters), np.array(
            [row.mean for row in clusters] + reseeded
        )
