"""A naive Bayes classifier, implemented with joins, that predicts an incident's category from its text.

The vocabulary stays in a distributed table. Texts are heavily duplicated, so each distinct text is
tokenised and scored once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.operators.combining import union_all
from beatbook.storage.scratch import materialize

_TEXT_COLUMNS = ["description", "place"]
_SMOOTHING = 0.01
# Log-probabilities are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def with_normalised_text(incidents: DataFrame) -> DataFrame:
    """Replace the two text columns with upper-case ``description`` and ``place``, mapping nulls to empty strings."""
    sources = dict(zip(_TEXT_COLUMNS, ("crime_description", "location_description")))
    normalised = {
        name: F.upper(F.lower(F.coalesce(source, F.lit(""))))
        for name, source in sources.items()
    }
    return incidents.withColumns(normalised).drop(*sources.values())


def predict_labels(training: DataFrame, incidents: DataFrame) -> DataFrame:
    """Train on the ``label`` column of ``training`` and add ``predicted_label`` and ``confidence`` to ``incidents``.

    Both inputs must come from ``with_normalised_text``. A text with no in-vocabulary token gets the most
    frequent label. Both columns are null if there are no training rows.
    """
    examples = materialize(training.groupBy(*_TEXT_COLUMNS, "label").count())
    token_counts = materialize(
        examples.withColumn("token", F.explode(_tokenize()))
        .groupBy("token", "label")
        .agg(F.sum("count").alias("uses"))
    )
    label_stats = materialize(_compute_label_stats(examples, token_counts))
    predictions = materialize(
        _select_best_labels(
            _compute_label_scores(
                incidents.select(*_TEXT_COLUMNS).distinct(), token_counts, label_stats
            )
        )
    )
    top_label, top_share = label_stats.orderBy(F.desc("share"), "label").select(
        "label", "share"
    ).first() or (None, None)
    return (
        incidents.select("*", _text_key())
        .join(predictions, "wording", "left")
        .select(
            *incidents.columns,
            F.coalesce("best_label", F.lit(top_label)).alias("predicted_label"),
            F.coalesce("posterior", F.lit(top_share)).alias("confidence"),
        )
    )


def _compute_label_scores(
    texts: DataFrame, token_counts: DataFrame, label_stats: DataFrame
) -> DataFrame:
    """Compute the joint log-probability of each text and each label that shares a token with it.

    The score sums the log prior, the unseen-token log-probability for every in-vocabulary token, and a
    correction for tokens seen with the label. This avoids needing rows for unseen token-label pairs.
    """
    vocabulary = token_counts.select("token").distinct()
    return (
        texts.select(_text_key(), F.explode(_tokenize()).alias("token"))
        .join(vocabulary, "token", "left_semi")
        .withColumn("known", F.count("*").over(Window.partitionBy("wording")))
        .join(token_counts, "token")
        .groupBy("wording", "known", "label")
        .agg(
            F.sum(_to_fixed_point(F.log1p(F.col("uses") / _SMOOTHING))).alias("refund")
        )
        .join(label_stats, "label")
        .selectExpr("wording", "label", "prior + known * unseen + refund AS score")
    )


def _select_best_labels(scores: DataFrame) -> DataFrame:
    score_gap = F.max("score").over(Window.partitionBy("wording")) - F.col("score")
    return (
        scores.withColumn("behind", score_gap)
        .groupBy("wording")
        .agg(
            F.min(F.when(F.col("behind") == 0, F.col("label"))).alias("best_label"),
            (
                _FIXED_POINT_SCALE
                / F.sum(_to_fixed_point(F.exp(-F.col("behind") / _FIXED_POINT_SCALE)))
            ).alias("posterior"),
        )
    )


def _text_key() -> Column:
    """Hash the text columns into a compact join key, to avoid repeating a long text for each of its tokens."""
    return F.unhex(F.md5(F.to_json(F.array(*_TEXT_COLUMNS)))).alias("wording")


def _tokenize() -> Column:
    """Return the distinct words of the full description, plus one token for the location type."""
    words = F.array_distinct(
        F.regexp_extract_all("description", F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    return F.array_append(words, F.concat(F.lit("at "), "place"))


def _to_fixed_point(value: Column) -> Column:
    return F.floor(value * _FIXED_POINT_SCALE + 0.5)


def _compute_label_stats(examples: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Compute each label's ``share`` of the training rows, log prior and unseen-token log-probability."""
    vocabulary_size = token_counts.agg(F.count_distinct("token")).scalar()
    num_incidents = examples.agg(F.sum("count")).scalar()
    combined_counts = union_all(
        [examples.select("label", "count"), token_counts.select("label", "uses")]
    )
    totals = combined_counts.groupBy("label").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    return totals.select(
        "label",
        (F.col("count") / num_incidents).alias("share"),
        _to_fixed_point(F.log(F.col("count") / num_incidents)).alias("prior"),
        _to_fixed_point(-F.log(F.col("uses") / _SMOOTHING + vocabulary_size)).alias(
            "unseen"
        ),
    )
