"""Forecast each division's daily number of permits, for crew planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    least,
    lit,
    median,
    pmod,
    posexplode,
    regr_sxx,
    regr_sxy,
)

from outagelens.functions.text import or_unknown
from outagelens.plans.reuse import materialize

# Trend shrinkage: this many days of history give it half weight, and longer histories give more.
_TREND_PRIOR_DAYS = 14
# Clip outliers, such as storms and holidays, to within this factor of the weekday median.
_TREND_CHANGE_LIMIT = 1.25


def forecast_permit_volume(
    permits: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` count so far for ``horizon_days`` from ``cutoff``.

    Per-division counts are too noisy to model directly. Instead, the network total is forecast from
    its weekly seasonality and trend, then allocated to divisions by their historical share.
    """
    division_keys = ["circle", "division"]
    daily_counts = materialize(
        permits.groupBy(*map(or_unknown, division_keys), "report_date").agg(
            count("*").alias("actual")
        )
    )
    history = daily_counts.filter(col("report_date") < cutoff)
    network_forecast = _forecast_network_volume(history, cutoff, horizon_days).scalar()
    forecasts = (
        history.groupBy(*division_keys)
        .agg(F.sum("actual").alias("past_permits"))
        .withColumn("outlook", network_forecast)
        .select(
            *division_keys,
            "past_permits",
            posexplode("outlook").alias("day", "per_past_permit"),
        )
        .withColumn("report_date", date_add(lit(cutoff), "day"))
    )
    return forecasts.join(
        daily_counts, [*division_keys, "report_date"], "left"
    ).selectExpr(
        *division_keys,
        "report_date",
        "coalesce(actual, 0) AS actual",
        "past_permits * per_past_permit AS forecast",
    )


def _forecast_network_volume(
    history: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return a single array of daily network forecasts, divided by the historical permit total.

    Each weekday has its own level. All share one growth rate, which is estimated within weekdays so
    that weekly seasonality isn't mistaken for a trend.
    """
    weekday_median = col("usual")
    weekday_stats = (
        history.groupBy(datediff("report_date", lit(cutoff)).alias("day"))
        .agg(F.sum("actual").alias("actual"))
        .withColumn("weekday", pmod("day", 7))
        .withColumn("usual", median("actual").over(Window.partitionBy("weekday")))
        .withColumn(
            "permits",
            least(
                greatest("actual", weekday_median / _TREND_CHANGE_LIMIT),
                weekday_median * _TREND_CHANGE_LIMIT,
            ),
        )
        .groupBy("weekday")
        .agg(
            F.sum("actual").alias("actual"),
            count("*").alias("days"),
            avg("permits").alias("level"),
            avg("day").alias("midpoint"),
            regr_sxy("permits", "day").alias("sxy"),
            regr_sxx("permits", "day").alias("sxx"),
        )
    )
    network_stats = weekday_stats.agg(
        expr(
            "map_from_entries(collect_list((weekday, (level, midpoint)))) AS by_weekday"
        ),
        expr("sum(actual) AS total"),
        expr("avg(level) AS usual_level"),
        expr(f"""
            coalesce(try_divide(sum(sxy), sum(sxx * level)), 0)
            * sum(days) / (sum(days) + {_TREND_PRIOR_DAYS}) AS growth
        """),
    )
    return network_stats.selectExpr(f"""
        transform(sequence(0, {horizon_days - 1}), day -> greatest(0, coalesce(
            by_weekday[day % 7].level * (1 + growth * (day - by_weekday[day % 7].midpoint)),
            usual_level)) / total)
    """)
