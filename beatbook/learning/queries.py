"""Queries that fit each model on the earlier incidents in a data directory and apply it to the later ones."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import catalog
from beatbook.changes.current import read_current
from beatbook.functions.conversions import canonical
from beatbook.functions.grid import POINT
from beatbook.learning import arrests, contagion, forecasts, segments, wording
from beatbook.storage.scratch import materialize
from beatbook.storage.warehouse import Warehouse


def predict_arrest(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Fit a scorecard on incidents before ``cutoff``, store it, and use it to score the later incidents."""
    current = read_current(
        spark,
        data_dir,
        "incident_date",
        "was_arrested",
        *arrests.FEATURE_SOURCE_COLUMNS
    )
    incidents = materialize(current)
    is_training = F.col("incident_date") < cutoff
    scorecard_table = Warehouse.temporary(spark)[catalog.ARREST_SCORECARD]
    scorecard_table.replace(arrests.fit_scorecard(incidents.filter(is_training)))
    scored = arrests.with_arrest_probability(
        incidents.filter(~is_training), scorecard_table.read()
    )
    return scored.select("id", "was_arrested", "arrest_probability")


def classify_offense_text(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Predict the crime category from text, for unlabelled incidents and those on or after ``cutoff``."""
    columns = (
        "incident_date",
        "crime_category",
        "crime_description",
        "location_description",
    )
    labelled = read_current(spark, data_dir, *columns).withColumn(
        "label", canonical("crime_category")
    )
    incidents = materialize(
        wording.with_normalised_text(labelled.drop("crime_category"))
    )
    is_training = (F.col("incident_date") < cutoff) & F.col("label").isNotNull()
    predictions = wording.predict_labels(
        incidents.filter(is_training), incidents.filter(~is_training)
    )
    return predictions.select("id", "label", "predicted_label", "confidence")


def forecast_weekly_incidents(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 6, 2)
) -> DataFrame:
    """Forecast incidents per district for the twelve weeks starting at ``cutoff``, a Monday."""
    current = read_current(spark, data_dir, "incident_date", "police_district")
    return forecasts.weekly_district_forecast(current, cutoff)


def predict_hot_cells(
    spark: SparkSession, data_dir: str, first_month: dt.date = dt.date(2025, 5, 1)
) -> DataFrame:
    """Predict which grid cells will have the most incidents in the three months starting at ``first_month``."""
    return forecasts.hot_cell_forecast(
        read_current(spark, data_dir, "incident_date", *POINT), first_month
    )


def segment_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster beats into five segments by their crime category distribution."""
    return segments.segment_profiles(
        segments.build_beat_profiles(
            read_current(spark, data_dir, "crime_category", "beat")
        )
    )


def self_exciting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each cell's risk into long-term background and contagion from recent nearby incidents."""
    return contagion.split_risk(
        read_current(spark, data_dir, "incident_date", "loaded_at", *POINT)
    )
