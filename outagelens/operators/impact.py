"""Outage impact metrics: consumers affected, minutes lost and energy lost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, to_date, when

from outagelens.functions import clock
from outagelens.functions.numbers import to_exact_decimal, exact_sum
from outagelens.functions.text import is_non_empty, or_unknown
from outagelens.operators.cleaning import filter_positive_duration
from outagelens.operators.selection import filter_live
from outagelens.plans.running import with_running_aggregates
from outagelens.reports import PERMIT, TRIP

# Exclusive upper bound in hours of each age band for open outages; older ones are "over_24h".
AGE_BANDS = {"future": 0, "under_1h": 1, "1h_to_4h": 4, "4h_to_24h": 24}

_HOURS_PER_CHUNK = 10_000


def live_impact_overlap(outages: DataFrame) -> DataFrame:
    """Compare the displayed daily live totals with the totals deduplicated by feeder."""
    feeder_totals = (
        filter_live(outages)
        .groupBy(
            "report_date", when(is_non_empty("feeder"), col("feeder")).alias("feeder")
        )
        .agg(
            F.sum(to_exact_decimal("consumers")).alias("consumers"),
            F.sum(to_exact_decimal("load_mw")).alias("load_mw"),
            to_exact_decimal(F.max("consumers")).alias("most_consumers"),
            to_exact_decimal(F.max("load_mw")).alias("most_load_mw"),
            expr(
                f"bool_or(report = '{PERMIT}') AND bool_or(report = '{TRIP}') AS has_both"
            ),
        )
    )
    return feeder_totals.groupBy("report_date").agg(
        expr("double(sum(consumers)) AS consumers_shown"),
        expr(
            "double(sum(if(feeder IS NULL, consumers, most_consumers))) AS consumers_once"
        ),
        expr("double(sum(load_mw)) AS load_shown_mw"),
        expr("double(sum(if(feeder IS NULL, load_mw, most_load_mw))) AS load_once_mw"),
        expr("count_if(has_both AND feeder IS NOT NULL) AS shared_feeders"),
    )


def interruption_impact(trips: DataFrame) -> DataFrame:
    """Roll up weekly consumer-minutes and energy lost by division, circle and network.

    A null division marks a circle subtotal, and a null circle marks the network total.
    """
    rollup_columns = ["week_start", "circle", "division"]
    division_totals = (
        filter_positive_duration(trips)
        .groupBy(
            clock.week_start("event_ts").alias("week_start"),
            or_unknown("circle"),
            or_unknown("division"),
        )
        .agg(
            count("*").alias("trips"),
            F.sum(to_exact_decimal("consumers")).alias("consumers"),
            expr("sum(consumers * duration_min) AS consumer_minutes"),
            expr("sum(load_mw * duration_min) / 60 AS energy_mwh"),
        )
    )
    totals = division_totals.groupingSets(
        [rollup_columns, rollup_columns[:2], rollup_columns[:1]], *rollup_columns
    ).agg(
        F.sum("trips").alias("trips"),
        F.sum("consumers").cast("double").alias("consumers_interrupted"),
        F.sum("consumer_minutes").alias("consumer_minutes"),
        F.sum("energy_mwh").alias("energy_mwh"),
    )
    per_consumer_sql = (
        "if(consumers_interrupted > 0, consumer_minutes / consumers_interrupted, NULL)"
    )
    return totals.withColumn("minutes_per_consumer", expr(per_consumer_sql))


def concurrent_trips_peak(trips: DataFrame) -> DataFrame:
    """Return each circle's peak concurrent trips, when first reached, and the consumers affected.

    Each trip emits +1 at its start and -1 at its end, so a running sum gives the concurrency.
    """
    deltas = (
        filter_positive_duration(trips)
        .select(
            or_unknown("circle"),
            "event_ts",
            "end_ts",
            to_exact_decimal("consumers").alias("cut_off"),
        )
        .selectExpr(
            "circle",
            "stack(2, event_ts, 1, cut_off, end_ts, -1, -cut_off) AS (at, n, consumers)",
        )
        .groupBy("circle", "at")
        .agg(F.sum("n").alias("n"), F.sum("consumers").alias("consumers"))
    )
    sums = {"n": col("n"), "consumers": col("consumers")}
    running_totals = with_running_aggregates(
        deltas, ["circle"], to_date("at"), ["at"], sums=sums
    )
    peaks = running_totals.groupBy("circle").agg(
        expr("min(struct(-n, at, n, consumers)) AS peak")
    )
    return peaks.selectExpr(
        "circle",
        "peak.n AS peak_trips",
        "peak.at AS peak_at",
        "double(peak.consumers) AS consumers_at_peak",
    )


def hourly_energy_loss(trips: DataFrame) -> DataFrame:
    """Allocate each trip's lost load to the clock hours it spans, aggregated per circle.

    A trip can last for months, so it isn't exploded into one row per hour. It emits only its first
    and last hour, and a running sum per circle accounts for the hours in between.
    """
    circle_window = Window.partitionBy("circle").orderBy("hour_start")
    hours_to_next_boundary = clock.hours_between("hour_start", "next_start").cast("int")
    boundary_hours = (
        _aggregate_boundary_hours(filter_positive_duration(trips))
        .withColumns(
            {
                "going_on": F.sum("change").over(circle_window),
                "load_going_on": F.sum("load_change").over(circle_window),
                "next_start": lead("hour_start").over(circle_window),
            }
        )
        .withColumn(
            "span", when(col("going_on") > 0, hours_to_next_boundary).otherwise(1)
        )
    )
    # Offset 0 is the boundary hour; later offsets contain only trips that span the full hour.
    hourly = _explode_offsets(boundary_hours).selectExpr(
        "circle",
        "timestampadd(HOUR, offset, hour_start) AS hour_start",
        "going_on - if(offset = 0, opened, 0) AS passing",
        "double(load_going_on - if(offset = 0, load_opened, 0)) AS load_passing",
        *(
            f"if(offset = 0, {name}, 0) AS {name}"
            for name in ("edges", "minutes", "mw_minutes")
        ),
    )
    return hourly.selectExpr(
        "circle",
        "hour_start",
        "edges + passing AS trips",
        "minutes + 60 * passing AS outage_minutes",
        "mw_minutes / 60 + load_passing AS energy_mwh",
    )


def _aggregate_boundary_hours(trips: DataFrame) -> DataFrame:
    """Aggregate the trips that start or end in each hour, per circle."""
    inclusive_end = expr("end_ts - INTERVAL 1 MICROSECOND")
    segments = (
        trips.withColumns(
            {
                "first_hour": clock.truncate_to_hour("event_ts"),
                "last_hour": clock.truncate_to_hour(inclusive_end),
            }
        )
        .selectExpr(
            "circle",
            "load_mw",
            "first_hour < last_hour AS spills",
            """stack(2, first_hour, event_ts, least(end_ts, first_hour + INTERVAL 1 HOUR), 1,
                        last_hour, last_hour, end_ts, -1)
               AS (hour_start, since, till, side)""",
        )
        .filter("spills OR side = 1")
        .withColumn("minutes", clock.minutes_between("since", "till"))
        .withColumn("step", expr("side * int(spills)"))
    )
    return segments.groupBy(or_unknown("circle"), "hour_start").agg(
        count("*").alias("edges"),
        F.sum("minutes").alias("minutes"),
        expr("sum(load_mw * minutes) AS mw_minutes"),
        F.sum("step").alias("change"),
        F.sum(to_exact_decimal(expr("step * load_mw"))).alias("load_change"),
        expr("count_if(step = 1) AS opened"),
        F.sum(to_exact_decimal(expr("if(step = 1, load_mw, 0)"))).alias("load_opened"),
    )


def _explode_offsets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``offset`` from 0 to ``span - 1``.

    A mistyped year can produce a span of millions of hours, so spans are split into chunks and
    rebalanced across tasks.
    """
    chunks = expr(f"explode(sequence(0, span - 1, {_HOURS_PER_CHUNK}))")
    offsets = expr(
        f"explode(sequence(chunk, least(chunk + {_HOURS_PER_CHUNK}, span) - 1))"
    )
    return (
        df.withColumn("chunk", chunks).hint("rebalance").withColumn("offset", offsets)
    )


def live_outage_aging(outages: DataFrame) -> DataFrame:
    """Bucket the outages that were live at the end of each day into age bands."""
    day_end = "cast(date_add(report_date, 1) AS timestamp_ntz)"
    when_clauses = " ".join(
        f"WHEN event_ts > timestampadd(HOUR, -{hours}, {day_end}) THEN '{band}'"
        for band, hours in AGE_BANDS.items()
    )
    age_band = expr(f"CASE {when_clauses} ELSE 'over_24h' END AS age_band")
    return (
        filter_live(outages)
        .groupBy("report_date", "report", or_unknown("circle"), age_band)
        .agg(
            count("*").alias("n"),
            exact_sum("consumers").alias("consumers"),
            F.min("event_ts").alias("oldest_ts"),
        )
    )
