"""Run audit log: a STARTED row is written before each build and updated to SUCCESS after it."""

import contextlib
import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.functions.periods import timestamp_literal, utc_now
from beatbook.schemas import RUN_AUDIT, require_schema
from beatbook.storage.warehouse import Warehouse

_UNFINISHED_PARTITION = "unfinished"


def _audit_partition() -> Column:
    """Partition unfinished rows separately, so that finishing a run does not rewrite the whole log."""
    return F.when(F.col("run_finished_at").isNull(), _UNFINISHED_PARTITION).otherwise(
        "finished"
    )


class AuditLog:
    """The audit table of a warehouse. Timestamps default to the current UTC time."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse[catalog.RUN_AUDIT]

    def read(self) -> DataFrame:
        return self._table.read(if_missing=RUN_AUDIT)

    def add(self, runs_df: DataFrame) -> None:
        """Append audit rows unchanged, for example to import them from a legacy system."""
        self._table.append(
            require_schema(runs_df, RUN_AUDIT).select(*RUN_AUDIT.names),
            _audit_partition(),
        )

    @contextlib.contextmanager
    def run(
        self,
        model_name: str,
        started_at: dt.datetime | None = None,
        finished_at: dt.datetime | None = None,
        close_stale_runs: bool = True,
        run_id: str | None = None,
    ) -> Iterator[None]:
        """Audit the build inside the ``with`` block. If it raises, its row stays STARTED.

        Success closes every unfinished row of the model, including those of earlier crashed runs, because
        the table they were building is now up to date. If ``close_stale_runs`` is false, only this run's
        row is closed.
        """
        started_at = started_at or utc_now()
        row = (
            F.lit(model_name),
            timestamp_literal(started_at),
            F.lit(None).cast("timestamp_ntz"),
            F.lit("STARTED"),
        )
        self.add(
            self._table.spark.range(1, numPartitions=1)
            .select(*row)
            .toDF(*RUN_AUDIT.names)
        )
        yield
        self.finish(
            model_name, finished_at, None if close_stale_runs else started_at, run_id
        )

    def finish(
        self,
        model_name: str,
        finished_at: dt.datetime | None = None,
        started_at: dt.datetime | None = None,
        run_id: str | None = None,
    ) -> None:
        """Close the model's unfinished rows, or only the one matching ``started_at``. Idempotent per ``run_id``."""
        should_close = F.col("model_name") == model_name
        if started_at:
            should_close &= F.col("run_started_at") == timestamp_literal(started_at)
        column_updates = {
            "run_finished_at": F.when(
                should_close, timestamp_literal(finished_at or utc_now())
            ),
            "status": F.when(should_close, "SUCCESS").otherwise(F.col("status")),
        }
        updated_df = self._table.read([_UNFINISHED_PARTITION]).withColumns(
            column_updates
        )
        self._table.replace_partitions(
            [_UNFINISHED_PARTITION],
            updated_df,
            _audit_partition(),
            run_id and f"{model_name} in {run_id}",
        )
