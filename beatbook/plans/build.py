"""Build the warehouse tables from their persisted upstream tables."""

import contextlib
import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.catalog import (
    DAILY_MART,
    DIM_CRIME_TYPE,
    DIM_DATE,
    DIM_LOCATION,
    FACT_EVENTS,
    RAW_INCIDENTS,
    STAGED_INCIDENTS,
    YEARLY_MART,
)
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.operators.combining import union_all
from beatbook.plans.audit import AuditLog
from beatbook.plans.dimensions import (
    crime_type_dimension,
    date_dimension,
    location_dimension,
)
from beatbook.plans.fact import fact_events
from beatbook.plans.marts import daily_mart, compute_daily_mart, yearly_mart
from beatbook.plans.staging import staged_table
from beatbook.storage.scratch import short_lived_scratch
from beatbook.storage.tables import Table
from beatbook.storage.warehouse import TableName, Warehouse

log = logging.getLogger(__name__)

_MAX_CONCURRENT_TABLES = 4


@dataclass(frozen=True)
class Model:
    """A table definition: its transformation, upstream tables and incident count expression."""

    table: TableName
    compute: Callable[..., DataFrame]
    parents: tuple[TableName, ...]
    incidents: str | None = "sum(total_incidents)"
    audited: bool = False
    divided_by: tuple[str, ...] = ()


class BuildFailed(RuntimeError):
    """Raised when some tables fail to build. Those tables keep their previous version."""

    def __init__(self, tables: list[str], run_id: str):
        super().__init__(f"not built: {', '.join(tables)}; resume with run id {run_id}")
        self.tables = tables
        self.run_id = run_id


def warehouse_models(
    rules: OffenseRules = DEFAULT_RULES, strict: bool = False
) -> tuple[Model, ...]:
    """Return the seven models, from staging to marts, in dependency order."""
    staged = (STAGED_INCIDENTS,)
    dimensions = (DIM_DATE, DIM_LOCATION, DIM_CRIME_TYPE)
    return (
        Model(
            STAGED_INCIDENTS,
            partial(staged_table, strict=strict),
            (RAW_INCIDENTS,),
            "count(*)",
        ),
        Model(DIM_CRIME_TYPE, partial(crime_type_dimension, rules=rules), staged),
        Model(DIM_LOCATION, location_dimension, staged),
        Model(DIM_DATE, date_dimension, staged, incidents=None),
        Model(
            FACT_EVENTS,
            fact_events,
            (*staged, *dimensions),
            "sum(incident_count)",
            divided_by=("incident_year",),
        ),
        Model(
            DAILY_MART,
            daily_mart,
            (FACT_EVENTS, *dimensions),
            audited=True,
            divided_by=("year",),
        ),
        Model(YEARLY_MART, yearly_mart, (FACT_EVENTS, DIM_DATE, DIM_LOCATION)),
    )


MODELS = warehouse_models()


def select_models(
    warehouse: Warehouse, selection: str | None, models: Sequence[Model] = MODELS
) -> list[Model]:
    """Return the models matching ``selection``, or all models if it is None.

    Supports ``layer:LAYER``, ``TABLE``, ``+TABLE`` (include upstream) and ``TABLE+`` (include downstream).
    """
    if selection is None:
        return list(models)
    if selection.startswith("layer:"):
        layer = selection.removeprefix("layer:").upper()
        matched = {
            model.table
            for model in models
            if warehouse.layer_of(model.table).upper() == layer
        }
    else:
        matched = {
            model.table for model in models if model.table.name == selection.strip("+")
        }
    if not matched:
        raise ValueError(f"{selection!r} selects no table")
    upstream, downstream = set(matched), set(matched)
    for model in reversed(models):
        if selection.startswith("+") and model.table in upstream:
            upstream.update(model.parents)
    for model in models:
        if selection.endswith("+") and downstream.intersection(model.parents):
            downstream.add(model.table)
    return [model for model in models if model.table in upstream | downstream]


def build(
    warehouse: Warehouse,
    selection: str | None = None,
    run_id: str | None = None,
    models: Sequence[Model] = MODELS,
) -> None:
    """Rebuild the selected tables, running independent builds concurrently.

    A failure blocks only downstream tables. Reusing a ``run_id`` resumes that run and skips the tables
    it already completed.
    """
    run_id = run_id or uuid.uuid4().hex
    selected = select_models(warehouse, selection, models)
    log.info("build %s: %s", run_id, ", ".join(model.table.name for model in selected))
    futures: dict[TableName, Future] = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as executor:
        for model in selected:
            parent_futures = [
                futures[parent] for parent in model.parents if parent in futures
            ]
            task = inheritable_thread_target(warehouse.spark)(_build_table)
            futures[model.table] = executor.submit(
                task, warehouse, model, run_id, parent_futures
            )
    failures = {
        table.name: future.exception()
        for table, future in futures.items()
        if future.exception()
    }
    if failures:
        raise BuildFailed(list(failures), run_id) from next(iter(failures.values()))


def _build_table(
    warehouse: Warehouse, model: Model, run_id: str, waits_for: list[Future]
) -> None:
    for parent_future in waits_for:
        parent_future.result()
    table = warehouse[model.table]
    audit_log = AuditLog(warehouse)
    if table.has_batch(run_id):
        # The run may have stopped between publishing the table and closing its audit row.
        if model.audited:
            audit_log.finish(model.table.name, run_id=run_id)
        return
    audit_context = (
        audit_log.run(model.table.name, run_id=run_id)
        if model.audited
        else contextlib.nullcontext()
    )
    with audit_context, short_lived_scratch(warehouse.spark):
        table.replace(
            model.compute(*(warehouse[parent].read() for parent in model.parents)),
            model.divided_by,
            run_id,
        )
    log.info("built %s", model.table.name)


def rebuild_daily_mart(
    warehouse: Warehouse,
    staged: DataFrame,
    started_at: dt.datetime | None = None,
    finished_at: dt.datetime | None = None,
) -> Table:
    """Rebuild only the daily mart, directly from staged rows, with audit logging. Timestamps default to now."""
    with AuditLog(warehouse).run(DAILY_MART.name, started_at, finished_at):
        return warehouse[DAILY_MART].replace(compute_daily_mart(staged), ["year"])


def build_report(
    warehouse: Warehouse, selection: str | None = None, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Return row and incident counts for each selected table, computed from the persisted data."""
    return union_all(
        warehouse[model.table]
        .read()
        .select(
            F.lit(warehouse.layer_of(model.table)).alias("layer"),
            F.lit(model.table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.expr(
                f"nvl({model.incidents}, 0)" if model.incidents else "bigint(NULL)"
            ).alias("incidents"),
        )
        for model in select_models(warehouse, selection, models)
    )
