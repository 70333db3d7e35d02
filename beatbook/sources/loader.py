"""Atomic, idempotent loading of file deliveries into the raw table."""

import itertools
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook import catalog
from beatbook.operators.combining import union_all
from beatbook.sources.forces import METRO, Force
from beatbook.sources.landing import DELIVERY_KEY, LandingFolder
from beatbook.sources.lines import inspect_deliveries, path_matches, read_fields
from beatbook.storage.scratch import materialize, short_lived_scratch
from beatbook.storage.tables import Table, get_partition_names
from beatbook.storage.warehouse import TableName, Warehouse

log = logging.getLogger(__name__)

_LOG_SCHEMA = """file_path string, delivered_at timestamp_ntz, status string, record_lines bigint,
    rows_loaded bigint, first_bad_line bigint, content_changed boolean, fingerprint bigint"""


def _day_partition(timestamp_col: str) -> Column:
    """Return the delivery date as a partition value, so the partition count does not grow with the file count."""
    return F.col(timestamp_col).cast("date").cast("string")


@dataclass(frozen=True)
class Loader:
    """Loads deliveries into a force's raw table and records each delivery's status in the load log.

    * ``IGNORED``: its path does not match ``pattern``, which defaults to the force's file pattern.
    * ``ABORTED``: it has a malformed line. The entire delivery is quarantined; others are not affected.
    * ``LOADED``: it is the first well-formed delivery of its path or, with ``replace``, the latest.
    * ``SKIPPED``: another delivery of its path takes precedence.

    A load stages its log entries, commits to the raw table atomically, and only then appends the entries to the
    log. If it fails after the commit, the next run completes it; if before, nothing is loaded. A restart therefore
    never loses or duplicates a file. ``on_loaded`` receives the new raw rows and a batch ID that is stable across
    restarts.
    """

    warehouse: Warehouse
    pattern: str | None = None
    replace: bool = False
    force: Force = METRO
    deliveries_per_load: int = 5_000
    on_loaded: Callable[[DataFrame, str], None] | None = None

    def raw_table(self) -> DataFrame:
        return self.warehouse[self.force.raw_table].read(
            if_missing=self.force.raw_schema
        )

    def history(self) -> DataFrame:
        """Return the load log, which has one row per delivery regardless of how often the loader has run."""
        return self._own(catalog.LOAD_LOG).read(
            if_missing=StructType.fromDDL(_LOG_SCHEMA)
        )

    def load_folder(
        self, landing: LandingFolder, subpaths: Sequence[str] = ("",)
    ) -> None:
        """Load new deliveries from the landing folder, oldest first, optionally restricted to ``subpaths``.

        Ignored files are logged without being opened, so their lines are not counted.
        """
        self._finish_load()
        with short_lived_scratch(self.warehouse.spark):
            pending = materialize(self._unlogged(landing.deliveries(subpaths)))
            for locations in self._in_batches(
                pending.filter(self._is_wanted()).orderBy(*reversed(DELIVERY_KEY)),
                "location",
            ):
                with short_lived_scratch(self.warehouse.spark):
                    self._load(landing.read(locations))
            ignored = pending.filter(~self._is_wanted())
            if not ignored.isEmpty():
                self._log(
                    ignored.selectExpr(
                        *DELIVERY_KEY, "'IGNORED' AS status", "0L AS rows_loaded"
                    )
                )

    def retry_aborted(self, landing: LandingFolder) -> None:
        """Rescan only the paths that were aborted and never loaded, and load any new deliveries there."""
        history = self.history()
        unresolved = history.filter("status = 'ABORTED'").join(
            history.filter("status = 'LOADED'"), "file_path", "left_anti"
        )
        for paths in self._in_batches(
            unresolved.select("file_path").distinct(), "file_path"
        ):
            self.load_folder(landing, paths)

    def load_lines(self, lines: DataFrame) -> None:
        """Load the new deliveries in ``lines``, which must contain every line of each delivery."""
        self._finish_load()
        with short_lived_scratch(self.warehouse.spark):
            self._load(materialize(self._unlogged(lines)))

    def _in_batches(self, df: DataFrame, column: str) -> Iterator[tuple[str, ...]]:
        """Stream a column of paths to the driver in batches, since Spark's readers take paths as arguments."""
        return itertools.batched(
            (row[0] for row in df.select(column).toLocalIterator()),
            self.deliveries_per_load,
        )

    def _load(self, lines: DataFrame) -> None:
        log_entries = (
            self._own(catalog.LOAD_IN_PROGRESS)
            .replace(self._judge(inspect_deliveries(lines)))
            .read()
        )
        status_counts = dict(log_entries.groupBy("status").count().collect())
        if "ABORTED" in status_counts:
            self._set_aside(lines, log_entries.filter("status = 'ABORTED'"))
            log.warning(
                "%d malformed files were set aside; the load log names their lines",
                status_counts["ABORTED"],
            )
        if "LOADED" in status_counts:
            self._store(lines, log_entries.filter("status = 'LOADED'"))
            self._finish_load()
        else:
            self._log(log_entries)

    def _store(self, lines: DataFrame, accepted: DataFrame) -> None:
        """Write accepted deliveries to the raw table, rewriting only the partitions that contain superseded rows."""
        raw_table = self.warehouse[self.force.raw_table]
        schema = self.force.raw_schema
        new_rows = read_fields(lines, accepted, self.force.fields).withColumnRenamed(
            "delivered_at", "loaded_at"
        )
        superseded = (
            self.history()
            .filter("status = 'LOADED'")
            .join(accepted, "file_path", "left_semi")
        )
        partitions = (
            get_partition_names(superseded, _day_partition("delivered_at"))
            if self.replace
            else []
        )
        retained_rows = (
            raw_table.read(partitions, schema).join(accepted, "file_path", "left_anti")
            if partitions
            else new_rows.limit(0)
        )
        raw_table.replace_partitions(
            partitions,
            union_all([new_rows, retained_rows]).select(schema.names),
            _day_partition("loaded_at"),
            self._batch(),
        )

    def _finish_load(self) -> None:
        raw_table = self.warehouse[self.force.raw_table]
        batch_id = self._batch()
        if not raw_table.has_batch(batch_id):
            return
        log_entries = self._own(catalog.LOAD_IN_PROGRESS).read()
        if self.on_loaded:
            loaded = log_entries.filter("status = 'LOADED'").selectExpr(
                "file_path", "delivered_at AS loaded_at"
            )
            raw_rows = raw_table.read(
                get_partition_names(loaded, _day_partition("loaded_at"))
            )
            self.on_loaded(raw_rows.join(loaded, loaded.columns, "left_semi"), batch_id)
        self._log(log_entries)

    def _set_aside(self, lines: DataFrame, aborted: DataFrame) -> None:
        """Quarantine the lines of malformed deliveries, since the sender may overwrite the original files."""
        table = self._own(catalog.MALFORMED_FILES)
        aborted_lines = lines.join(aborted, list(DELIVERY_KEY), "left_semi").selectExpr(
            *DELIVERY_KEY, "bigint(line_no) line_no", "line"
        )
        quarantined_keys = (
            table.read(if_missing=aborted_lines.schema).select(*DELIVERY_KEY).distinct()
        )
        table.append(
            aborted_lines.join(quarantined_keys, list(DELIVERY_KEY), "left_anti")
        )

    def _batch(self) -> str:
        """Return the batch ID of the next load to be logged, derived from the load log's version."""
        return f"load#{self._own(catalog.LOAD_LOG).version().number}"

    def _own(self, table: TableName) -> Table:
        return self.warehouse[self.force.own(table)]

    def _is_wanted(self) -> Column:
        return path_matches(self.pattern or self.force.file_pattern)

    def _unlogged(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.history().select(*DELIVERY_KEY), list(DELIVERY_KEY), "left_anti"
        )

    def _log(self, entries: DataFrame) -> None:
        self._own(catalog.LOAD_LOG).append(
            union_all([self.history().limit(0), entries.drop("header")])
        )

    def _judge(self, deliveries: DataFrame) -> DataFrame:
        """Build log entries for inspected deliveries, taking earlier loads of the same paths into account."""
        loaded = (
            self.history()
            .filter("status = 'LOADED'")
            .selectExpr(*DELIVERY_KEY, "fingerprint", "false AS is_new")
        )
        candidates = union_all([deliveries.withColumn("is_new", F.lit(True)), loaded])

        # Compare each delivery with the first well-formed delivery of the same path that takes precedence over it.
        is_malformed = F.col("first_bad_line").isNotNull()
        precedence = (
            [F.desc("delivered_at")] if self.replace else ["is_new", "delivered_at"]
        )
        preceding_window = (
            Window.partitionBy("file_path")
            .orderBy(*precedence)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preferred_fingerprint = F.first(
            F.when(~is_malformed, F.col("fingerprint")), ignorenulls=True
        ).over(preceding_window)
        status = (
            F.when(~self._is_wanted(), "IGNORED")
            .when(preferred_fingerprint.isNotNull(), "SKIPPED")
            .when(is_malformed, "ABORTED")
            .otherwise("LOADED")
        )
        return (
            candidates.withColumns({"status": status, "rival": preferred_fingerprint})
            .filter("is_new")
            .selectExpr(
                *DELIVERY_KEY,
                "status",
                "record_lines",
                "if(status = 'LOADED', record_lines, 0) AS rows_loaded",
                "if(status = 'ABORTED', first_bad_line, NULL) AS first_bad_line",
                "if(status = 'SKIPPED', fingerprint != rival, NULL) AS content_changed",
                "fingerprint",
                "header",
            )
        )
