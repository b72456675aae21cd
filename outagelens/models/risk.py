"""Estimate each feeder's probability of tripping in the coming days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from outagelens.functions.text import is_non_empty
from outagelens.plans.reuse import materialize
from outagelens.reports import PERMIT, TRIP

# Lower bound on a feeder's expected trip days, as a fraction of the mean across feeders.
_MIN_EXPECTED_TRIP_DAYS = 0.02
# Lower bound on the dispersion between feeders (variance over squared mean).
_MIN_DISPERSION = 0.01


def predict_feeder_trip_risk(
    outages: DataFrame, cutoff: date, days: int = 7
) -> DataFrame:
    """Return each known feeder's ``risk`` of tripping within ``days`` of ``cutoff``, and the outcome.

    Uses an empirical Bayes model of days with a trip, so a burst of trips counts once. A feeder's
    permit count sets its prior mean, and its trip history updates that prior, weighted by the
    observed dispersion between feeders. This avoids overconfidence for feeders with little data.
    """
    is_before_cutoff = col("report_date") < cutoff
    daily_stats = materialize(
        outages.filter(
            is_non_empty("feeder") & (col("report_date") < cutoff + timedelta(days))
        )
        .groupBy("feeder", "report_date", is_before_cutoff.alias("is_past"))
        .agg(
            expr(f"count_if(report = '{PERMIT}') AS permits"),
            expr(f"bool_or(report = '{TRIP}') AS tripped"),
        )
    )
    feeder_stats = (
        daily_stats.groupBy("feeder")
        .agg(
            expr("sum(if(is_past, permits, NULL)) AS permits"),
            expr("count_if(is_past AND tripped) AS trip_days"),
            expr("bool_or(NOT is_past AND tripped) AS tripped"),
        )
        .filter("permits IS NOT NULL")
    )

    prior = feeder_stats.agg(expr("""struct(
            avg(trip_days) AS mean,
            avg(permits) AS mean_permits,
            coalesce(regr_slope(trip_days, permits), 0) AS slope,
            var_pop(trip_days) AS variance,
            coalesce(regr_slope(trip_days, permits) * covar_pop(trip_days, permits), 0) AS explained
        )"""))
    history_days = daily_stats.filter("is_past").agg(count_distinct("report_date"))
    expected_trip_days = expr(f"""greatest(
        prior.mean + prior.slope * (permits - prior.mean_permits), prior.mean * {_MIN_EXPECTED_TRIP_DAYS}
    )""")
    # Overdispersion: the residual variance after accounting for permits and Poisson noise.
    dispersion = expr(f"""greatest(
        try_divide(prior.variance - prior.explained - prior.mean,
                   prior.mean * prior.mean + prior.explained), {_MIN_DISPERSION}
    )""")
    # The gamma-Poisson probability of at least one more trip day.
    risk = expr(f"""
        1 - pow(1 + {days} / history_days * expected * spread / (1 + expected * spread),
                -(trip_days + 1 / spread))
    """)
    return (
        feeder_stats.withColumns(
            {"prior": prior.scalar(), "history_days": history_days.scalar()}
        )
        .withColumns({"expected": expected_trip_days, "spread": dispersion})
        .select("feeder", "tripped", risk.alias("risk"))
    )
