"""Predict a solver run's runtime and failure risk from features available before it starts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, regexp_extract

from orbitloom.functions.names import station_of
from orbitloom.functions.times import HOUR
from orbitloom.models.learning import fit_classifier, fit_log_target_regressor, predict
from orbitloom.operators.skew import lookup_join

RUNTIME_FEATURES = ("config", "host", "span_class", "config_and_span")
FAILURE_FEATURES = ("config", "host", "receiver", "span_fault", "config_and_receiver")

_PATH_SPAN_PATTERN = r"_(\d{1,10})_(\d{1,10})\.[^.]*$"


def _with_span(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the observation file's `span_s` from the catalog, falling back to the timestamps in its path."""
    spans = catalog.groupBy(col("path").alias("obs_path")).agg(
        expr("max(bigint(time_end) - time_start) AS span_s")
    )
    start, end = (
        regexp_extract("obs_path", _PATH_SPAN_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return lookup_join(runs, spans, ["obs_path"], "left").withColumn(
        "span_s", coalesce("span_s", end - start)
    )


def add_runtime_features(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `RUNTIME_FEATURES` to rows with `obs_path`, `config` and `host`. Spans are binned in log2 steps of 0.5."""
    return (
        _with_span(runs, catalog)
        .selectExpr(
            "*", "coalesce(string(rint(2 * log2(span_s))), 'unknown') AS span_class"
        )
        .selectExpr("*", "config || ' ' || span_class AS config_and_span")
    )


def add_failure_features(
    runs: DataFrame, catalog: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add the `FAILURE_FEATURES` to rows with `name`, `obs_path`, `config` and `host`."""
    runs_with_station = _with_span(runs, catalog).withColumn(
        "station", station_of("name")
    )
    return lookup_join(
        runs_with_station, stations.select("station", "receiver"), ["station"], "left"
    ).selectExpr(
        "*",
        f"CASE WHEN span_s < 0 THEN 'inverted' WHEN span_s < {HOUR} THEN 'short' END AS span_fault",
        "config || ' ' || receiver AS config_and_receiver",
    )


def predict_runtimes(
    runs: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on successful runs started before `cutoff` and return actual and predicted seconds for later ones."""
    features_df = add_runtime_features(
        runs.filter("exit_code = 0 AND run_seconds > 0"), catalog
    )
    is_training = col("started_at") < cutoff
    model = fit_log_target_regressor(
        features_df.filter(is_training), RUNTIME_FEATURES, "run_seconds"
    )
    scored = predict(model, features_df.filter(~is_training), "predicted_seconds")
    return scored.selectExpr(
        "run_id", "run_seconds AS actual_seconds", "predicted_seconds"
    )


def predict_failures(
    runs: DataFrame, catalog: DataFrame, stations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on completed runs started before `cutoff` and return the outcome and predicted risk for later ones."""
    completed_runs = runs.filter("exit_code IS NOT NULL").selectExpr(
        "*", "exit_code != 0 AS failed"
    )
    features_df = add_failure_features(completed_runs, catalog, stations)
    is_training = col("started_at") < cutoff
    model = fit_classifier(features_df.filter(is_training), FAILURE_FEATURES, "failed")
    return predict(model, features_df.filter(~is_training), "risk").select(
        "run_id", "failed", "risk"
    )
