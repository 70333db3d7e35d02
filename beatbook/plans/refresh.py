"""The monthly refresh pipeline, from feed ingestion to marts and data tests."""

import datetime as dt

from pyspark.sql import DataFrame

from beatbook import catalog
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import previous_month
from beatbook.plans.build import build, warehouse_models
from beatbook.plans.snapshots import take_snapshot
from beatbook.quality.data_tests import run_tests
from beatbook.sources.feed import is_landed, land_month
from beatbook.sources.landing import LandingFolder
from beatbook.sources.loader import Loader
from beatbook.storage.warehouse import Warehouse


def refresh_month(
    feed: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    run_date: dt.date | None = None,
    rules: OffenseRules = DEFAULT_RULES,
) -> DataFrame:
    """Land and load the month before ``run_date``, then rebuild, snapshot and test. Return the test report.

    Every step is idempotent per run date: rerunning a date resumes from the interrupted step, and is a
    no-op after a complete run. Landing is skipped for a month that a backfill has already landed.
    """
    run_date = run_date or dt.date.today()
    run_id = f"refresh-{run_date}"
    if not is_landed(landing, previous_month(run_date)[0]):
        land_month(feed, landing, warehouse, run_date)
    Loader(warehouse).load_folder(landing)
    build(warehouse, run_id=run_id, models=warehouse_models(rules))
    take_snapshot(
        warehouse,
        warehouse[catalog.DIM_CRIME_TYPE].read(),
        dt.datetime.combine(run_date, dt.time()),
    )
    return (
        warehouse[catalog.TEST_REPORT]
        .replace(run_tests(warehouse), batch=run_id)
        .read()
    )
