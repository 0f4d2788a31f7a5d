"""Models that train on earlier daily partitions and score later ones."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    min_by,
    posexplode,
    struct,
    trim,
    try_divide,
    weekday,
    when,
)

from fleetlake.functions.columns import total
from fleetlake.functions.text import is_filled
from fleetlake.functions.times import date_of
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.regression import fit_ridge_regression, hash_features
from fleetlake.plans.metrics import JobResult, finish_job, compute_metrics
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.pricing.quotes import MAX_EURO_PRICE, filter_euro_quotes

DESCRIPTION_COLUMNS = (
    "original_vehicle_category",
    "original_crs",
    "original_sample_vehicle",
)

_SCORED_COLUMNS = (
    "pickup_station",
    "competitor",
    "mapped_crs",
    "length_of_rent",
    "pickup_date_time",
    "shop_date_time",
    "price",
)


def predict_prices(quotes: DataFrame, score_from: date) -> JobResult:
    """Train on euro quotes before ``score_from`` and predict prices from that date onward.

    The model is linear in log price, so each feature has a multiplicative effect and an unseen
    value has a multiplier of 1. The metrics are the mean absolute log errors of the model and of
    a baseline that always predicts the geometric mean.
    """
    featurized = filter_euro_quotes(quotes).withColumns(
        {"traits": _quote_features(), "label": ln("price")}
    )
    training = featurized.where(col("folder_date") < score_from)
    holdout = featurized.where(col("folder_date") >= score_from)
    train_stats = compute_metrics(training, quotes=count("*"), mean=avg("label"))
    if train_stats["quotes"]:
        scored = fit_ridge_regression(training, train_stats["quotes"], prior_rows=3)(
            holdout
        )
        log_price = least(
            greatest("prediction", lit(-10)), lit(math.log(MAX_EURO_PRICE))
        )
    else:
        scored, log_price = holdout, lit(None)
    rows, errors = materialize_with_metrics(
        scored.select(*_SCORED_COLUMNS, exp(log_price).alias("predicted_price")),
        model_error=avg(F.abs(ln("predicted_price") - ln("price"))),
        baseline_error=avg(F.abs(lit(train_stats["mean"]) - ln("price"))),
    )
    return finish_job(
        "expected_prices", rows, training_quotes=train_stats["quotes"], **errors
    )


def _quote_features() -> Column:
    pickup_date = date_of("pickup_date_time")
    return hash_features(
        {
            "length": "length_of_rent",
            "days": datediff(date_of("return_date_time"), pickup_date),
            "lead_week": floor(datediff(pickup_date, date_of("shop_date_time")) / 7),
            "weekday": weekday(pickup_date),
            "station": "pickup_station",
            "sold_in": "point_of_sales",
            "size": "mapped_scrs",
            "class": "mapped_crs",
            "seller": "competitor",
            "channel": "channel",
            "protection": "protection",
            "tariff": "tariff_type",
            "payment": "payment_type",
        }
    )


def predict_vehicle_classes(quotes: DataFrame, score_from: date) -> JobResult:
    """Predict the class code of each vehicle description quoted on or after ``score_from``.

    Quotes are pre-aggregated by description, label and train/holdout split; training, scoring and
    evaluation all reuse these counts. The baseline predicts the most frequent training label.
    """
    label = when(is_filled("mapped_crs"), col("mapped_crs"))
    is_holdout = col("folder_date") >= score_from
    counts = materialize(
        quotes.groupBy(
            *DESCRIPTION_COLUMNS, label.alias("label"), is_holdout.alias("is_later")
        ).agg(count("*").alias("quotes"))
    )
    training = counts.where(~col("is_later") & col("label").isNotNull())
    holdout = counts.where("is_later")
    label_counts = training.groupBy("label").agg(F.sum("quotes").alias("label_quotes"))
    train_stats = compute_metrics(
        label_counts,
        quotes=total("label_quotes"),
        commonest=min_by("label", struct(-col("label_quotes"), "label")),
    )
    majority_class = lit(train_stats["commonest"]).cast("string")

    descriptions = holdout.groupBy(*DESCRIPTION_COLUMNS).agg(
        F.sum("quotes").alias("quotes"),
        total(when(col("label").isNull(), col("quotes"))).alias("unmapped"),
    )
    priors = label_counts.select(
        "label", (col("label_quotes") / train_stats["quotes"]).alias("prior")
    )
    predictions = _predict_naive_bayes(descriptions, training, priors)
    rows = materialize(
        lookup_join(
            descriptions, predictions, DESCRIPTION_COLUMNS, match_nulls=True
        ).withColumn("predicted_crs", coalesce("predicted_crs", majority_class))
    )

    def compute_accuracy(prediction: Column) -> Column:
        correct_count = total(when(col("label") == prediction, col("quotes")))
        return try_divide(correct_count, F.sum("quotes"))

    labeled_predictions = lookup_join(
        holdout.where(col("label").isNotNull()),
        rows.select(*DESCRIPTION_COLUMNS, "predicted_crs"),
        DESCRIPTION_COLUMNS,
        match_nulls=True,
    )
    metrics = compute_metrics(
        labeled_predictions,
        model_accuracy=compute_accuracy(col("predicted_crs")),
        baseline_accuracy=compute_accuracy(majority_class),
    )
    return finish_job(
        "predicted_classes", rows, training_quotes=train_stats["quotes"], **metrics
    )


def _predict_naive_bayes(
    descriptions: DataFrame,
    training: DataFrame,
    priors: DataFrame,
    smoothing: float = 0.1,
) -> DataFrame:
    """Predict class codes with naive Bayes, implemented as joins of count tables.

    The features are the three description columns. Each feature value's label distribution is
    interpolated with the priors, which get weight ``smoothing``. Unseen feature-label pairs then
    contribute the same constant to every score, so only observed pairs need to be joined.
    """
    features = posexplode(array(*[trim(name) for name in DESCRIPTION_COLUMNS])).alias(
        "field", "clue"
    )
    feature_key = ["field", "clue"]
    training_features = training.select("label", "quotes", features).where(
        is_filled("clue")
    )
    pair_counts = training_features.groupBy(*feature_key, "label").agg(
        F.sum("quotes").alias("pair_quotes")
    )
    feature_counts = pair_counts.groupBy(*feature_key).agg(
        F.sum("pair_quotes").alias("clue_quotes")
    )
    label_prob = col("pair_quotes") / (col("clue_quotes") + 1)
    weights = lookup_join(
        lookup_join(pair_counts, feature_counts, feature_key), priors, ["label"]
    ).withColumn(
        "weight", log1p((1 - smoothing) * label_prob / (smoothing * col("prior")))
    )
    return (
        lookup_join(
            descriptions.select(*DESCRIPTION_COLUMNS, features),
            weights,
            feature_key,
            how="inner",
        )
        .groupBy(*DESCRIPTION_COLUMNS, "label")
        .agg((F.sum("weight") + ln(F.max("prior"))).alias("score"))
        .groupBy(*DESCRIPTION_COLUMNS)
        .agg(
            min_by("label", struct(-F.round("score", 9), "label")).alias(
                "predicted_crs"
            )
        )
    )
