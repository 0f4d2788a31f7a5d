"""Forecasts for open issues: outcome probabilities and time to resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expm1,
    flatten,
    greatest,
    inline,
    lit,
    log1p,
    percentile_approx,
    transform,
    when,
)

from fleetlake.functions.columns import alias_columns
from fleetlake.functions.times import midnight, tracker_time
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.regression import (
    fit_ridge_regression,
    hash_feature,
    hash_features,
)
from fleetlake.plans.metrics import JobResult, finish_job
from fleetlake.plans.scratch import materialize, materialize_with_metrics
from fleetlake.tracker.changelog import (
    GLOBAL_ISSUE_KEY,
    get_latest_issues,
    status_changes,
)
from fleetlake.tracker.fields import STORY_POINTS

TERMINAL_STATUSES = {"ship_chance": "Shipped", "drop_chance": "Dropped"}
_STEPS_PER_PASS = 5


def compute_absorption_probabilities(
    issues: DataFrame, max_moves: int = 20
) -> DataFrame:
    """Compute ship and drop probabilities within ``max_moves`` transitions, per project and status.

    The observed transitions form a Markov chain per project. Each iteration joins the distinct
    transitions to the current probabilities, so this scales to workflows of any size.
    """
    latest_issues = get_latest_issues(
        issues,
        GLOBAL_ISSUE_KEY,
        project_key="issue_fields.project.key",
        changes=status_changes(),
    )
    transition_counts = materialize(
        latest_issues.select("project_key", inline("changes"))
        .groupBy("project_key", "from_status", "to_status")
        .count()
        .dropna()
    )
    source_keys = ["project_key", "from_status"]
    non_terminal_counts = transition_counts.where(
        ~col("from_status").isin(*TERMINAL_STATUSES.values())
    )
    outgoing_totals = non_terminal_counts.groupBy(*source_keys).agg(
        F.sum("count").alias("leaving")
    )
    transitions = materialize(
        lookup_join(non_terminal_counts, outgoing_totals, source_keys).withColumn(
            "chance", col("count") / col("leaving")
        )
    )
    probabilities = _propagate_probabilities(transitions, max_moves)

    status = explode(array("from_status", "to_status")).alias("status_name")
    statuses = transition_counts.select("project_key", status).distinct()
    return statuses.join(
        probabilities, ["project_key", "status_name"], "left"
    ).withColumns(
        {
            name: _absorption_probability(col("status_name"), target_status, col(name))
            for name, target_status in TERMINAL_STATUSES.items()
        }
    )


def _absorption_probability(
    status: Column, target_status: str, estimate: Column
) -> Column:
    """Return 1 for the target status, 0 for other absorbing states, else the current estimate."""
    return when(status == target_status, 1.0).otherwise(coalesce(estimate, lit(0.0)))


def _propagate_probabilities(transitions: DataFrame, max_moves: int) -> DataFrame:
    source_keys = ["project_key", col("from_status").alias("status_name")]
    probabilities = transitions.select(
        *source_keys, *[lit(0.0).alias(name) for name in TERMINAL_STATUSES]
    )
    probabilities = probabilities.distinct()
    update_exprs = {
        name: F.sum(
            col("chance")
            * _absorption_probability(col("to_status"), target_status, col(name))
        )
        for name, target_status in TERMINAL_STATUSES.items()
    }
    for step in range(1, max_moves + 1):
        successor_probabilities = probabilities.withColumnRenamed(
            "status_name", "to_status"
        )
        joined = lookup_join(
            transitions, successor_probabilities, ["project_key", "to_status"]
        )
        probabilities = joined.groupBy(*source_keys).agg(*alias_columns(update_exprs))
        if step % _STEPS_PER_PASS == 0:
            probabilities = materialize(probabilities)
    return probabilities


def predict_resolution_days(issues: DataFrame, split_date: date) -> JobResult:
    """Predict the days to resolution for issues created on or after ``split_date``.

    A ridge regression on log(1 + days) is trained on issues resolved before that date, using only
    features available at issue creation. The metrics are the log-scale mean absolute errors of
    the model and of a baseline that always predicts the training median.
    """
    latest_issues = get_latest_issues(
        issues,
        GLOBAL_ISSUE_KEY,
        traits=_issue_features(),
        created=tracker_time("issue_fields.created"),
        resolved_at=tracker_time("issue_fields.resolutiondate"),
    )
    seconds = (col("resolved_at") - col("created")).cast("decimal(20,6)").cast("double")
    is_training = col("label").isNotNull() & (col("resolved_at") < midnight(split_date))
    dataset, training_stats = materialize_with_metrics(
        latest_issues.withColumn(
            "actual_days", when(seconds >= 0, seconds / 86_400)
        ).withColumn("label", log1p("actual_days")),
        issues=count_if(is_training),
        median=percentile_approx(when(is_training, col("label")), 0.5),
    )
    new_issues = dataset.where(col("created") >= midnight(split_date))
    if training_stats["issues"]:
        training_issues = dataset.where(is_training)
        predict = fit_ridge_regression(
            training_issues, training_stats["issues"], prior_rows=10
        )
        scored = predict(new_issues)
        predicted_days = expm1(greatest("prediction", lit(0)))
    else:
        scored = new_issues
        predicted_days = lit(None).cast("double")
    predictions, error_metrics = materialize_with_metrics(
        scored.select(
            "issue_id", "actual_days", predicted_days.alias("predicted_days")
        ),
        model_error=avg(F.abs(log1p("predicted_days") - log1p("actual_days"))),
        baseline_error=avg(F.abs(lit(training_stats["median"]) - log1p("actual_days"))),
    )
    return finish_job(
        "expected_durations",
        predictions,
        training_issues=training_stats["issues"],
        **error_metrics,
    )


def _issue_features() -> Column:
    fields = col("issue_fields")

    def hash_values(feature_name: str, values: Column) -> Column:
        return transform(values, lambda value: hash_feature(feature_name, value))

    scalar_features = hash_features(
        {
            "type": fields["issuetype"]["name"],
            "priority": fields["priority"]["name"],
            "points": STORY_POINTS,
            "project": fields["project"]["key"],
            "board": "board_id",
        }
    )
    array_features = [
        hash_values("label", fields["labels"]),
        hash_values("component", fields["components"]["name"]),
    ]
    return flatten(array_compact(array(scalar_features, *array_features)))
