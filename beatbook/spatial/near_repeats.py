"""Near-repeat analysis: for each incident, count recent prior incidents of the same category nearby.

Within a fixed area the number of such pairs grows quadratically, so they are counted without being
enumerated. Spark partitions space and time into boxes, each holding its own incidents and the events
within range of them. Each task then counts whole quadtree cells at once and checks individual events
only along the boundary of each search radius.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div
from beatbook.functions.grid import has_valid_coordinates
from beatbook.functions.keys import all_not_null
from beatbook.functions.periods import MICROS_PER_HOUR, epoch_micros, from_epoch_micros
from beatbook.spatial.crowds import split_dense_boxes
from beatbook.storage.scratch import materialize

_BOX_KEY = ["crime_category", "box_x", "box_y", "box_t"]
# Box size as a multiple of the search range on each axis, so that most events belong to one or two boxes.
_BOX_SCALE = 8
# Cells with at most this many events in the time window are checked event by event.
_BRUTE_FORCE_THRESHOLD = 12
_INCIDENTS_PER_STEP = 10_000
_COUNTS_SCHEMA = "id string, crime_category string, at bigint, forerunners bigint, same_point bigint, last bigint"


def near_repeats(
    current: DataFrame, feet: int = 500, hours: int = 168, rows_per_task: int = 250_000
) -> DataFrame:
    """Count the prior same-category incidents within ``feet`` and ``hours`` of each incident.

    Returns the total (``forerunners``), the count at identical coordinates (``same_point``) and the
    timestamp of the latest match. Both limits are inclusive, and simultaneous incidents are excluded.
    To handle skew, a box with more than ``rows_per_task`` rows is split by space and time and its
    partial counts are summed.
    """
    search_range = {"x": feet, "y": feet, "t": hours * MICROS_PER_HOUR}
    incidents = materialize(_assign_boxes(current, search_range))
    count_partition = partial(
        _count_in_boxes,
        feet=feet,
        micros=search_range["t"],
        rows_per_task=rows_per_task,
    )

    def count_by_work_key(df: DataFrame, *split_keys: str) -> DataFrame:
        work_key = F.concat_ws(" ", *split_keys, *reversed(_BOX_KEY)).alias("work")
        partitioned = df.select(
            work_key, "id", "crime_category", "at", *search_range, "weight"
        ).repartition("work")
        return partitioned.sortWithinPartitions("work", "t").mapInArrow(
            count_partition, _COUNTS_SCHEMA
        )

    # Without skew, one row is both a query incident and a countable event, and each box yields final counts.
    events = _replicate_to_adjacent_boxes(
        incidents.withColumn("weight", F.lit(1).cast("bigint")), search_range
    )
    dense_boxes = materialize(
        events.groupBy(*_BOX_KEY).count().filter(F.col("count") > rows_per_task)
    )
    counts = count_by_work_key(events.join(dense_boxes, _BOX_KEY, "left_anti"))
    if not dense_boxes.isEmpty():
        resolved_counts, pending_rows = split_dense_boxes(
            events.join(dense_boxes, _BOX_KEY, "left_semi"),
            _BOX_KEY,
            feet,
            search_range["t"],
            rows_per_task,
        )
        partial_counts = count_by_work_key(pending_rows, "clump", "partner").union(
            resolved_counts.select(counts.columns)
        )
        sums = (F.sum(name).alias(name) for name in ("forerunners", "same_point"))
        counts = counts.union(
            partial_counts.groupBy("id", "crime_category", "at").agg(
                *sums, F.max("last")
            )
        )
    return counts.select(
        "id",
        "crime_category",
        from_epoch_micros(F.col("at")).alias("incident_timestamp"),
        "forerunners",
        "same_point",
        from_epoch_micros(F.col("last")).alias("last_forerunner_at"),
    )


def _assign_boxes(current: DataFrame, search_range: dict[str, int]) -> DataFrame:
    """Assign each incident to a box, with ``x``, ``y`` and ``t`` relative to the box's origin."""
    points = current.filter(
        has_valid_coordinates() & all_not_null("incident_timestamp", "crime_category")
    ).withColumns(
        {
            "x": F.col("x_coordinate"),
            "y": F.col("y_coordinate"),
            "t": epoch_micros("incident_timestamp"),
        }
    )
    box_sizes = {axis: distance * _BOX_SCALE for axis, distance in search_range.items()}
    return points.select(
        "id",
        "crime_category",
        F.col("t").alias("at"),
        *(
            floor_div(F.col(axis), box_size).alias(f"box_{axis}")
            for axis, box_size in box_sizes.items()
        ),
        *(
            F.pmod(axis, F.lit(box_size)).alias(axis)
            for axis, box_size in box_sizes.items()
        ),
    )


def _replicate_to_adjacent_boxes(
    events: DataFrame, search_range: dict[str, int]
) -> DataFrame:
    """Replicate each event to the adjacent boxes within search range. Replicas have a null ``id``."""
    for axis, distance in search_range.items():
        box_size = distance * _BOX_SCALE
        position = F.col(axis)
        step = F.col("step")
        steps = (
            F.when(position >= box_size - distance, F.lit([0, 1]))
            .when(F.lit(axis != "t") & (position < distance), F.lit([0, -1]))
            .otherwise(F.lit([0]))
        )
        shifted_cols = {
            f"box_{axis}": F.col(f"box_{axis}") + step,
            axis: position - step.cast("bigint") * box_size,
            "id": F.when(step == 0, F.col("id")),
        }
        events = (
            events.withColumn("step", F.explode(steps))
            .withColumns(shifted_cols)
            .drop("step")
        )
    return events


def _count_in_boxes(
    batches: Iterator[pa.RecordBatch], feet: int, micros: int, rows_per_task: int
) -> Iterator[pa.RecordBatch]:
    """Count near repeats in rows sorted by work key and time, batching small boxes together."""
    for batch in _rebatch_by_work_key(batches, rows_per_task):
        box_idx = batch["work"].dictionary_encode().indices.to_numpy().astype(np.int64)
        x, y, t = (batch[axis].to_numpy() for axis in "xyt")
        weight = batch["weight"].fill_null(0).to_numpy()
        is_event = weight > 0
        is_incident = batch["id"].is_valid().to_numpy(zero_copy_only=False)

        # Shift each box into a disjoint time range so that they can share one quadtree without cross-matching.
        shifted_times = box_idx * micros * (_BOX_SCALE + 2) + t
        event_times = shifted_times[is_event]
        incident_times = shifted_times[is_incident]
        window_bounds = np.searchsorted(
            event_times, incident_times - micros
        ), np.searchsorted(event_times, incident_times)
        tree = _EventTree(
            x[is_event] + feet, y[is_event] + feet, weight[is_event], feet
        )
        prior_counts, same_point_counts, latest_idx = tree.count(
            x[is_incident] + feet, y[is_incident] + feet, *window_bounds
        )

        incidents = batch.filter(is_incident).select(["id", "crime_category", "at"])
        latest_times = (
            incidents["at"].to_numpy()
            - incident_times
            + np.append(event_times, 0)[latest_idx]
        )
        metrics = [
            prior_counts,
            same_point_counts,
            pa.array(latest_times, mask=prior_counts == 0),
        ]
        yield pa.record_batch(
            [*incidents.columns, *metrics],
            [*incidents.column_names, "forerunners", "same_point", "last"],
        )


def _rebatch_by_work_key(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into chunks of about ``target_rows`` rows without splitting a work key."""
    buffer, rows_since_flush = [], 0
    for batch in batches:
        buffer.append(batch)
        rows_since_flush += batch.num_rows
        if rows_since_flush >= target_rows:
            combined = pa.concat_batches(buffer)
            last_key_start = combined["work"].index(combined["work"][-1]).as_py()
            if last_key_start:
                yield combined.slice(0, last_key_start)
            buffer = [combined.slice(last_key_start)]
            rows_since_flush = 0
    if buffer:
        yield pa.concat_batches(buffer)


class _EventTree:
    """Quadtree over time-ordered events, with the cell size halving at each level.

    Each level is sorted by cell and then by time, so a cell's events in a time window are a contiguous slice.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, feet: int):
        self.x = x
        self.y = y
        self.weight = weight
        self.feet = feet
        self.top = (2 * feet).bit_length()
        self.width = (_BOX_SCALE + 2) * feet + (2 << self.top)
        self._levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def count(
        self, x: np.ndarray, y: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a radius query for each point over the events with indices in ``[start, end)``.

        Returns the total weight within the radius, the weight at the exact point, and the index of the
        latest event within the radius (-1 if there is none).
        """
        total = np.zeros(len(x), np.int64)
        latest_idx = np.full(len(x), -1)
        candidates = np.flatnonzero(start < end)
        for offset in range(0, len(candidates), _INCIDENTS_PER_STEP):
            chunk = candidates[offset : offset + _INCIDENTS_PER_STEP]
            for incident_idx, weight, event_idx in self._descend(
                x[chunk], y[chunk], start[chunk], end[chunk]
            ):
                np.add.at(total, chunk[incident_idx], weight)
                np.maximum.at(latest_idx, chunk[incident_idx], event_idx)
        low, high = self._slice(0, x, y, start, end)
        prefix_sums = self._level(0)[2]
        return total, prefix_sums[high] - prefix_sums[low], latest_idx

    def _descend(
        self, x: np.ndarray, y: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple]:
        """Traverse the tree, yielding incident indices, matched weights and each match's latest event index."""
        incident_idx = np.arange(len(x))
        cell_x = (x - self.feet) >> self.top
        cell_y = (y - self.feet) >> self.top
        for level in range(self.top, -1, -1):
            if not len(incident_idx):
                return
            incident_idx = np.repeat(incident_idx, 4)
            cell_x = (cell_x[:, None] + (0, 0, 1, 1)).ravel()
            cell_y = (cell_y[:, None] + (0, 1, 0, 1)).ravel()
            min_offset = np.stack(
                [
                    (cell_x << level) - x[incident_idx],
                    (cell_y << level) - y[incident_idx],
                ]
            )
            max_offset = min_offset + (1 << level) - 1
            intersects = (np.clip(0, min_offset, max_offset) ** 2).sum(
                axis=0
            ) <= self.feet**2
            contained = (
                (np.maximum(-min_offset, max_offset) ** 2).sum(axis=0) <= self.feet**2
            )[intersects]
            incident_idx = incident_idx[intersects]
            cell_x = cell_x[intersects]
            cell_y = cell_y[intersects]

            _, event_order, prefix_sums = self._level(level)
            low, high = self._slice(
                level, cell_x, cell_y, start[incident_idx], end[incident_idx]
            )
            full_match = contained & (high > low)
            yield incident_idx[full_match], prefix_sums[high[full_match]] - prefix_sums[
                low[full_match]
            ], event_order[high[full_match] - 1]

            needs_split = ~contained & (high - low > _BRUTE_FORCE_THRESHOLD)
            scan_sizes = np.where(contained | needs_split, 0, high - low)
            query_idx = np.repeat(incident_idx, scan_sizes)
            event_idx = event_order[
                np.repeat(low + scan_sizes - scan_sizes.cumsum(), scan_sizes)
                + np.arange(len(query_idx))
            ]
            in_radius = (self.x[event_idx] - x[query_idx]) ** 2 + (
                self.y[event_idx] - y[query_idx]
            ) ** 2 <= self.feet**2
            yield query_idx[in_radius], self.weight[event_idx[in_radius]], event_idx[
                in_radius
            ]

            incident_idx = incident_idx[needs_split]
            cell_x = 2 * cell_x[needs_split]
            cell_y = 2 * cell_y[needs_split]

    def _slice(
        self,
        level: int,
        cell_x: np.ndarray,
        cell_y: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> list:
        keys = self._level(level)[0]
        return [
            np.searchsorted(keys, self._key(cell_x, cell_y, event_idx))
            for event_idx in (start, end)
        ]

    def _level(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a level's sorted keys, event indices and weight prefix sums, built lazily and cached."""
        if level not in self._levels:
            keys = np.sort(
                self._key(self.x >> level, self.y >> level, np.arange(len(self.x)))
            )
            event_order = keys % (len(self.x) + 1)
            self._levels[level] = (
                keys,
                event_order,
                np.append(0, self.weight[event_order].cumsum()),
            )
        return self._levels[level]

    def _key(
        self, cell_x: np.ndarray, cell_y: np.ndarray, event_idx: np.ndarray
    ) -> np.ndarray:
        return (cell_x * self.width + cell_y) * (len(self.x) + 1) + event_idx
