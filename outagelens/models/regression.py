"""Estimate restoration times and missing loads.

Both targets are positive and vary multiplicatively, so they are modelled on a log scale.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, exp, expr, lit, log

from outagelens.functions.numbers import parse_grouped_number
from outagelens.models.features import (
    UNLIMITED_ITERATIONS,
    categorical_terms,
    build_term_hasher,
)
from outagelens.operators.cleaning import filter_positive_duration
from outagelens.operators.prepare import (
    consumers_text,
    prepare_permits,
    prepare_trips,
    union_reports,
)
from outagelens.plans.reuse import materialize
from outagelens.reports import PERMIT, SOURCE_ORDER_COLUMNS, TRIP

# Shrinks the coefficients of terms that occur in fewer than about 0.1% of rows.
_RIDGE_PENALTY = 0.001
# Clamps log predictions so estimates stay finite and positive, even with extreme training data.
_LOG_LIMIT = 50


def predict_trip_durations(raw_trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict the duration of each trip on or after ``cutoff``, using features known at its start."""
    trips = prepare_trips(raw_trips, keep=["cause", "weather", "area_type"])
    is_before_cutoff = col("report_date") < cutoff
    predictions = _predict_log_linear(
        examples=filter_positive_duration(trips.filter(is_before_cutoff)),
        others=trips.filter(~is_before_cutoff),
        cells=["cause", "weather", "area_type", "isolation_type", "circle", "shift"],
        log_value=log("duration_min"),
    )
    return predictions.selectExpr(
        *SOURCE_ORDER_COLUMNS, "duration_min AS actual_min", "estimate AS predicted_min"
    )


def estimate_missing_loads(
    raw_permits: DataFrame, raw_trips: DataFrame, cutoff: date
) -> DataFrame:
    """Estimate the load of outages with consumers that have no load or are on or after ``cutoff``.

    The model predicts load per consumer. Counts with separators, like ``1,234``, are parsed in full.
    """
    feature_columns = ["report", "area_type", "division", "isolation_type"]
    outages = union_reports(
        prepare_permits(raw_permits, keep=["area_type", consumers_text(PERMIT)]),
        prepare_trips(raw_trips, keep=["area_type", consumers_text(TRIP)]),
    )
    consumer_count = coalesce(
        parse_grouped_number("consumers_text"), "consumers"
    ).alias("served")
    outages = materialize(
        outages.select(
            *feature_columns,
            *SOURCE_ORDER_COLUMNS,
            "report_date",
            "consumers",
            "load_mw",
            consumer_count,
        )
    ).filter("consumers > 0")
    is_training_row = (col("report_date") < cutoff) & (col("load_mw") > 0)
    predictions = _predict_log_linear(
        examples=outages.filter(is_training_row),
        others=outages.filter(~is_training_row),
        cells=feature_columns,
        log_value=log("load_mw") - log("served"),
    )
    return predictions.selectExpr(
        "report", *SOURCE_ORDER_COLUMNS, "load_mw", "estimate * served AS predicted_mw"
    )


def _predict_log_linear(
    examples: DataFrame, others: DataFrame, cells: Sequence[str], log_value: Column
) -> DataFrame:
    """Fit a log-linear ridge regression on ``examples`` and add its ``estimate`` to ``others``.

    ``cells`` names the categorical feature columns and ``log_value`` is the log of the target. The
    training data is scanned once and aggregated to a mean per feature combination. Weighting those
    means by row count gives the same fit. The estimate is null if there is no training data.
    """
    group_means = materialize(
        examples.groupBy(*cells)
        .agg(count("*").alias("rows"), avg(log_value).alias("label"))
        .withColumn("terms", categorical_terms(*cells))
    )
    if group_means.isEmpty():
        return others.withColumn("estimate", lit(None).cast("double"))

    ridge = LinearRegression(
        weightCol="rows",
        regParam=_RIDGE_PENALTY,
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[build_term_hasher(), ridge]).fit(group_means)
    predictions = model.transform(others.withColumn("terms", categorical_terms(*cells)))
    clamped = expr(f"least(greatest(prediction, -{_LOG_LIMIT}), {_LOG_LIMIT})")
    return predictions.withColumn("estimate", exp(clamped))
