"""End-to-end reporting jobs, each run on a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.changes.current import read_current, write_current_table
from beatbook.operators.combining import union_all
from beatbook.plans.marts import compute_unaggregated_daily_mart, compute_yearly_mart
from beatbook.plans.queries import create_built_warehouse
from beatbook.plans.staging import read_staged, stage
from beatbook.reports import comparisons, dashboards, outcomes, summaries, trends
from beatbook.reports.publishing import publish_extracts
from beatbook.sources.inputs import read_input
from beatbook.sources.neighbours import shire_timelines, store_sources
from beatbook.sources.queries import read_harmonised_feeds
from beatbook.storage.warehouse import Warehouse


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily incidents by police district and crime category."""
    return dashboards.daily_trend(
        compute_unaggregated_daily_mart(read_staged(spark, data_dir))
    )


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank police districts within each year by incident count and by arrest rate."""
    return dashboards.district_ranking(
        compute_yearly_mart(read_staged(spark, data_dir))
    )


def incident_map(
    spark: SparkSession, data_dir: str, year: int = 2024, category: str = "THEFT"
) -> DataFrame:
    """Return the map points for the given year and crime category."""
    # Filter on the raw column so the category predicate is pushed down to the Parquet reader.
    raw_df = read_input(spark, data_dir, "incident_raw").filter(
        F.col("primary_type") == category
    )
    return dashboards.map_points(stage(raw_df), year, category)


def publish_dashboards(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2025, 6, 2),
    first_month: dt.date = dt.date(2025, 5, 1),
) -> DataFrame:
    """Build a warehouse, publish the eight dashboard extracts, and return a summary of the stored output."""
    warehouse = create_built_warehouse(spark, data_dir)
    write_current_table(warehouse, read_staged(spark, data_dir))
    store_sources(warehouse, read_harmonised_feeds(spark, data_dir))
    warehouse[catalog.COMMUNITY_AREAS].replace(
        read_input(spark, data_dir, "community_areas")
    )
    return publish_extracts(warehouse, cutoff, first_month)


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals from ward to city level, per year and overall, broken down by severity."""
    return dashboards.area_rollup(
        compute_unaggregated_daily_mart(read_staged(spark, data_dir))
    )


def top_categories_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories per area and quarter."""
    return dashboards.top_categories(
        compute_unaggregated_daily_mart(read_staged(spark, data_dir))
    )


def rolling_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per district with 7-day, 28-day and year-to-date totals."""
    return trends.rolling_totals(read_staged(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the previous year, by community area and category."""
    return trends.year_over_year(read_staged(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile incidents by weekday and hour per district and severity, for shift planning."""
    return trends.weekly_clock(read_staged(spark, data_dir))


def weekly_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a category's count in a district spikes above its recent baseline."""
    return trends.weekly_spikes(read_staged(spark, data_dir))


def beat_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each beat's monthly counts for a monotonic trend."""
    return trends.beat_trends(read_staged(spark, data_dir))


def area_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank community areas within each year by severity-weighted incidents per resident."""
    current = read_current(
        spark, data_dir, "incident_date", "crime_category", "community_area"
    )
    return comparisons.area_risk(
        current, read_input(spark, data_dir, "community_areas")
    )


def arrest_rate_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's observed arrests with those expected for its case mix."""
    columns = (
        "incident_date",
        "crime_category",
        "was_arrested",
        "is_domestic",
        "police_district",
    )
    return comparisons.case_mix_arrests(read_current(spark, data_dir, *columns))


def city_monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three police forces by monthly category mix, arrest rate and relative volume."""
    return comparisons.city_months(
        union_all(read_harmonised_feeds(spark, data_dir).values())
    )


def months_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of shire reports with an arrest, by offense and elapsed months."""
    return outcomes.arrest_curves(
        shire_timelines(read_input(spark, data_dir, "shire_reports"))
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and blocks per district by month, year and overall, from stored monthly sketches."""
    sketch_table = Warehouse.temporary(spark)[catalog.MONTHLY_SKETCHES]
    sketch_table.replace(summaries.build_monthly_sketches(read_staged(spark, data_dir)))
    return summaries.distinct_estimates(sketch_table.read())


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from an incident to its last update, by year and category."""
    return summaries.compute_update_lag_quantiles(read_staged(spark, data_dir))


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's 100 most frequent (block, location description) pairs."""
    return summaries.busiest_places(read_staged(spark, data_dir))
