"""Publish dashboard extracts from a built warehouse to a dedicated layer."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from beatbook.catalog import (
    ALL_SOURCES,
    COMMUNITY_AREAS,
    CURRENT_INCIDENTS,
    DAILY_MART,
    FACT_EVENTS,
    YEARLY_MART,
)
from beatbook.learning.forecasts import hot_cell_forecast, weekly_district_forecast
from beatbook.plans.build import Model, build, build_report
from beatbook.reports import comparisons, dashboards
from beatbook.spatial.boundaries import locate_in_areas
from beatbook.storage.warehouse import TableName, Warehouse


def publish_extracts(
    warehouse: Warehouse,
    cutoff: dt.date,
    first_month: dt.date,
    selection: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite all extracts or the selected one, and return the stored row and incident counts of each.

    District forecasts start at ``cutoff`` (a Monday) and cell forecasts at ``first_month``. Inputs are stored tables
    and are not modified. A failed extract keeps its previous version; reusing a ``run_id`` resumes that run.
    """
    extracts = _extract_models(cutoff, first_month)
    build(warehouse, selection, run_id, extracts)
    return (
        build_report(warehouse, selection, extracts)
        .drop("layer")
        .withColumnRenamed("table_name", "extract_name")
    )


def _extract_models(cutoff: dt.date, first_month: dt.date) -> list[Model]:
    def make_model(
        name: str,
        transform: Callable[..., DataFrame],
        incidents_expr: str,
        *parents: TableName,
        **layout
    ) -> Model:
        return Model(
            TableName("DASHBOARD", name), transform, parents, incidents_expr, **layout
        )

    forecast_districts = partial(weekly_district_forecast, cutoff=cutoff)
    forecast_cells = partial(hot_cell_forecast, first_month=first_month)
    return [
        make_model(
            "incident_map",
            dashboards.all_map_points,
            "count(*)",
            FACT_EVENTS,
            divided_by=("incident_year",),
        ),
        make_model(
            "daily_trend", dashboards.daily_trend, "sum(total_incidents)", DAILY_MART
        ),
        make_model(
            "area_ranking",
            dashboards.district_ranking,
            "sum(total_incidents)",
            YEARLY_MART,
        ),
        make_model(
            "area_risk_index",
            comparisons.area_risk,
            "sum(incidents)",
            CURRENT_INCIDENTS,
            COMMUNITY_AREAS,
        ),
        make_model(
            "area_from_boundary",
            locate_in_areas,
            "count(boundary_area)",
            CURRENT_INCIDENTS,
            COMMUNITY_AREAS,
        ),
        make_model(
            "city_monthly_comparison",
            comparisons.city_months,
            "sum(incidents)",
            ALL_SOURCES,
        ),
        make_model(
            "forecast_weekly_incidents",
            forecast_districts,
            "sum(actual)",
            CURRENT_INCIDENTS,
        ),
        make_model(
            "predict_hot_cells", forecast_cells, "sum(actual)", CURRENT_INCIDENTS
        ),
    ]
