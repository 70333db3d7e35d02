"""Arrest probability model: a logistic regression stored as a scorecard.

The scorecard has one row per feature value with its log-odds coefficient, so analysts can read the model
and scoring takes only a few joins. It covers every value seen in training; unseen values contribute 0.
"""

import math

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.operators.numbering import add_row_numbers
from beatbook.storage.scratch import materialize

FEATURES = {
    "category": "upper(trim(crime_category))",
    "place": "upper(trim(location_description))",
    "domestic": "is_domestic",
    "district": "police_district",
    "time_of_day": "hour(incident_timestamp) div 4",
}
FEATURE_SOURCE_COLUMNS = (
    "crime_category",
    "location_description",
    "is_domestic",
    "police_district",
    "incident_timestamp",
)

_BASELINE = "baseline"
# Standard deviation of the normal prior on each coefficient.
_PRIOR_SD = 1.0
_MAX_LOG_ODDS = 15


def fit_scorecard(incidents: DataFrame) -> DataFrame:
    """Fit a scorecard (``feature``, ``value``, ``log_odds``) on the incidents with a known arrest outcome.

    Incidents with the same features and label are aggregated into one weighted row, so the cost of each
    optimizer iteration does not grow with the number of incidents.
    """
    feature_columns = [_feature_value(feature).alias(feature) for feature in FEATURES]
    labelled = incidents.filter("was_arrested IS NOT NULL")
    training_df = materialize(
        labelled.groupBy(
            *feature_columns, F.col("was_arrested").cast("double").alias("label")
        ).count()
    )
    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    if len(label_counts) == 2:
        scorecard = _fit_logistic_regression(training_df, sum(label_counts.values()))
    else:
        scorecard = _build_baseline_row(
            training_df,
            math.log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)),
        )
    # Rounding to four decimals removes floating-point noise from summation order, making the model reproducible.
    return scorecard.withColumn("log_odds", F.round("log_odds", 4))


def with_arrest_probability(incidents: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``arrest_probability``, which is always strictly between 0 and 1."""
    scored = incidents
    log_odds = (
        scorecard.filter(F.col("feature") == _BASELINE).agg(F.sum("log_odds")).scalar()
    )
    for feature in FEATURES:
        value_col = f"{feature}_value"
        points_col = f"{feature}_points"
        coefficients = (
            scorecard.filter(F.col("feature") == feature)
            .select("value", "log_odds")
            .toDF(value_col, points_col)
        )
        scored = scored.join(
            coefficients, _feature_value(feature) == F.col(value_col), "left"
        )
        log_odds += F.coalesce(points_col, F.lit(0.0))
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return scored.select(
        *incidents.columns,
        (1 / (1 + F.exp(-clipped_log_odds))).alias("arrest_probability"),
    )


def _feature_value(feature: str) -> Column:
    return F.expr(f"coalesce(string({FEATURES[feature]}), '')")


def _build_baseline_row(training_df: DataFrame, log_odds: float) -> DataFrame:
    row = {"feature": [_BASELINE], "value": [""], "log_odds": [log_odds]}
    return training_df.sparkSession.createDataFrame(pa.table(row))


def _fit_logistic_regression(training_df: DataFrame, incidents: int) -> DataFrame:
    """Fit the model, using a vocabulary ordered by feature and value to map each value to its coefficient index."""
    feature_values = training_df.unpivot(
        [], list(FEATURES), "feature", "value"
    ).distinct()
    vocabulary = materialize(
        add_row_numbers(feature_values, ["feature", "value"], "place", start=0)
    )
    feature_ranges = sorted(
        vocabulary.groupBy("feature").agg(F.min("place"), F.count("*")).collect()
    )
    for feature, offset, cardinality in feature_ranges:
        metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
        index = (F.col("place") - offset).alias(f"{feature}_index", metadata=metadata)
        index_lookup = vocabulary.filter(F.col("feature") == feature).select(
            index, F.col("value").alias(feature)
        )
        training_df = training_df.join(index_lookup, feature)

    index_cols, one_hot_cols = (
        [f"{feature}_{suffix}" for feature, _, _ in feature_ranges]
        for suffix in ("index", "flags")
    )
    l2_penalty = 1 / (incidents * _PRIOR_SD**2)
    stages = [
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        LogisticRegression(
            weightCol="count", regParam=l2_penalty, standardization=False, tol=1e-3
        ),
    ]
    model = Pipeline(stages=stages).fit(training_df).stages[-1]
    coefficients = pa.table(
        {"place": range(model.numFeatures), "log_odds": model.coefficients.toArray()}
    )
    coefficients_df = vocabulary.join(
        training_df.sparkSession.createDataFrame(coefficients), "place"
    ).drop("place")
    return _build_baseline_row(training_df, model.intercept).unionByName(
        coefficients_df
    )
