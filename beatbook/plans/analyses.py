"""Analyses defined as warehouse tables, computed from stored tables to avoid reprocessing the raw rows.

They are built like the other models. Those that read the current incidents require that table to be stored first.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from beatbook import catalog
from beatbook.catalog import CURRENT_INCIDENTS, DAILY_MART, STAGED_INCIDENTS
from beatbook.learning import arrests, contagion, segments
from beatbook.plans.build import Model
from beatbook.plans.staging import stage
from beatbook.quality import diagnostics
from beatbook.quality.coverage import volume_anomalies
from beatbook.quality.duplicates import report_clusters
from beatbook.quality.run_health import run_health
from beatbook.reports import comparisons, dashboards, summaries, trends
from beatbook.spatial import blocks, hotspots, maps
from beatbook.spatial.centres import geometric_medians
from beatbook.spatial.near_repeats import near_repeats
from beatbook.spatial.nearest import fill_from_nearest
from beatbook.spatial.scan import scan_for_clusters
from beatbook.storage.warehouse import TableName


def _report_model(
    name: str, compute: Callable[..., DataFrame], *parents: TableName
) -> Model:
    return Model(TableName("REPORT", name), compute, parents)


def _sketch_raw_rows(raw: DataFrame) -> DataFrame:
    """Build the monthly sketches. Only this analysis reads raw rows, as the staged table omits the block column."""
    return summaries.build_monthly_sketches(stage(raw))


def _score_arrests(current: DataFrame, scorecard: DataFrame) -> DataFrame:
    return arrests.with_arrest_probability(current, scorecard).select(
        "id", "was_arrested", "arrest_probability"
    )


def _segment_beats(current: DataFrame) -> DataFrame:
    return segments.segment_profiles(segments.build_beat_profiles(current))


ANALYSES = (
    _report_model("daily_trend", dashboards.daily_trend, DAILY_MART),
    _report_model("area_rollup", dashboards.area_rollup, DAILY_MART),
    _report_model("top_categories", dashboards.top_categories, DAILY_MART),
    _report_model("district_ranking", dashboards.district_ranking, catalog.YEARLY_MART),
    _report_model("run_health", run_health, catalog.RUN_AUDIT),
    _report_model("daily_volumes", volume_anomalies, catalog.ALL_SOURCES),
    _report_model("rolling_totals", trends.rolling_totals, STAGED_INCIDENTS),
    _report_model("year_over_year", trends.year_over_year, STAGED_INCIDENTS),
    _report_model("weekly_clock", trends.weekly_clock, STAGED_INCIDENTS),
    _report_model("weekly_spikes", trends.weekly_spikes, STAGED_INCIDENTS),
    _report_model("beat_trends", trends.beat_trends, STAGED_INCIDENTS),
    _report_model(
        "unlisted_categories", diagnostics.unlisted_categories, STAGED_INCIDENTS
    ),
    _report_model("null_key_causes", diagnostics.null_key_causes, STAGED_INCIDENTS),
    _report_model("location_centres", geometric_medians, STAGED_INCIDENTS),
    _report_model(
        "nearest_locations", fill_from_nearest, STAGED_INCIDENTS, catalog.DIM_LOCATION
    ),
    _report_model("case_mix_arrests", comparisons.case_mix_arrests, CURRENT_INCIDENTS),
    _report_model("density_surface", maps.density_surface, CURRENT_INCIDENTS),
    _report_model("map_sample", maps.sample_points, CURRENT_INCIDENTS),
    _report_model("hotspot_scores", hotspots.getis_ord_scores, CURRENT_INCIDENTS),
    _report_model("hotspot_regions", hotspots.dense_regions, CURRENT_INCIDENTS),
    _report_model("outbreaks", scan_for_clusters, CURRENT_INCIDENTS),
    _report_model("near_repeats", near_repeats, CURRENT_INCIDENTS),
    _report_model("block_sprees", blocks.sprees, CURRENT_INCIDENTS),
    _report_model("block_concentration", blocks.concentration, CURRENT_INCIDENTS),
    _report_model("report_clusters", report_clusters, CURRENT_INCIDENTS),
    _report_model("beat_segments", _segment_beats, CURRENT_INCIDENTS),
    _report_model("cell_risks", contagion.split_risk, CURRENT_INCIDENTS),
    Model(catalog.MAP_TILES, maps.density_tiles, (STAGED_INCIDENTS,)),
    Model(catalog.MONTHLY_SKETCHES, _sketch_raw_rows, (catalog.RAW_INCIDENTS,)),
    _report_model(
        "distinct_cases", summaries.distinct_estimates, catalog.MONTHLY_SKETCHES
    ),
    Model(catalog.ARREST_SCORECARD, arrests.fit_scorecard, (CURRENT_INCIDENTS,)),
    _report_model(
        "arrest_scores", _score_arrests, CURRENT_INCIDENTS, catalog.ARREST_SCORECARD
    ),
)
