"""Build cleaned, typed permit and trip tables from the archive of end-of-day exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from outagelens.functions.text import is_live
from outagelens.operators import cleaning
from outagelens.plans.joins import union_with_label
from outagelens.reports import PERMIT, SOURCE_ORDER_COLUMNS, TRIP
from outagelens.sources.schemas import CELL_COLUMNS

# The archive has a fixed schema per report, so each role maps to a known source column.
ARCHIVE_ROLES = {
    PERMIT: {
        "circle": "circle_name",
        "division": "division_name",
        "substation": "gss_pss_name",
        "outage_type": "outage_type",
        "isolation_type": "isolation_type",
        "status": "status",
        "consumers": "no_of_cons_affected",
        "load_mw": "load_mw",
        "issued_date": "ptw_issued_date",
        "issued_time": "ptw_issued_time",
    },
    TRIP: {
        "circle": "circle_name",
        "division": "division_name",
        "isolation_type": "isolation_type",
        "status": "status",
        "consumers": "total_connected_consumers",
        "load_mw": "load_mw",
        "start_text": "interruption_start_time",
        "end_text": "interruption_end_time",
    },
}


def with_event_time(
    raw_df: DataFrame, report: str, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Add ``event_ts``: the permit issue time or trip start time, or null if unparseable.

    ``form`` identifies which of the fallback ``date_forms`` parsed it, if one was needed.
    """
    roles = ARCHIVE_ROLES[report]
    if report == PERMIT:
        event_text = cleaning.concat_date_time(
            roles["issued_date"], roles["issued_time"]
        )
    else:
        event_text = roles["start_text"]
    return cleaning.parse_timestamps(
        raw_df, event_text, "event_ts", date_forms, form_into="form"
    )


def prepare_permits(
    raw_df: DataFrame, keep: Sequence[str | Column] = (), date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return a typed row for each raw permit row with a valid issue time. Duplicates are kept.

    ``keep`` lists extra raw columns or expressions to pass through. ``date_forms`` lists fallback
    date formats, as accepted by ``cleaning.parse_timestamps``.
    """
    return _with_typed_columns(raw_df, PERMIT, date_forms).select(
        *_identity_columns(),
        "outage_type",
        *_state_columns(PERMIT),
        "event_ts",
        "shift",
        "hour",
        *keep,
    )


def prepare_trips(
    raw_df: DataFrame, keep: Sequence[str | Column] = (), date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return a typed row for each raw trip row with a valid start time, even if its end is invalid.

    See ``prepare_permits`` for ``keep`` and ``date_forms``.
    """
    typed = _with_typed_columns(raw_df, TRIP, date_forms)
    end_col = ARCHIVE_ROLES[TRIP]["end_text"]
    with_end_ts = cleaning.parse_timestamps(typed, end_col, "end_ts", date_forms)
    return cleaning.with_duration(with_end_ts).select(
        *_identity_columns(),
        *_state_columns(TRIP),
        "event_ts",
        "end_ts",
        "duration_min",
        "shift",
        "hour",
        *keep,
    )


def prepare_permits_with_end(raw_df: DataFrame) -> DataFrame:
    """Prepare permits and add ``end_ts``: the time the crew returned the permit, or null."""
    permits = prepare_permits(raw_df, keep=["ptw_returned_at"])
    return cleaning.parse_timestamps(permits, "ptw_returned_at", "end_ts").drop(
        "ptw_returned_at"
    )


def source_cells(report: str) -> Column:
    """Return all raw cell columns as a ``cells`` struct, for use in ``keep``."""
    return expr(f"struct({', '.join(CELL_COLUMNS[report])})").alias("cells")


def consumers_text(report: str) -> Column:
    """Return the raw consumer count column as ``consumers_text``, for use in ``keep``."""
    return col(ARCHIVE_ROLES[report]["consumers"]).alias("consumers_text")


def union_reports(permits: DataFrame, trips: DataFrame) -> DataFrame:
    """Union permits and trips into one outage table with a ``report`` discriminator column.

    Columns missing from either input are filled with nulls.
    """
    return union_with_label({PERMIT: permits, TRIP: trips}, "report")


def prepare_outages(raw_permits: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Prepare permits and trips and union them into one table."""
    return union_reports(prepare_permits(raw_permits), prepare_trips(raw_trips))


def _with_typed_columns(
    raw_df: DataFrame, report: str, date_forms: Sequence[str]
) -> DataFrame:
    """Drop undated rows and derive the columns common to both reports. Raw columns are unchanged."""
    roles = ARCHIVE_ROLES[report]
    measures = {"_consumers": roles["consumers"], "_load_mw": roles["load_mw"]}
    return (
        with_event_time(raw_df, report, date_forms)
        .transform(cleaning.drop_undated)
        .transform(cleaning.coerce_measures, measures)
        .transform(cleaning.with_shift)
        .transform(cleaning.with_hour)
    )


def _identity_columns() -> list[str | Column]:
    return [
        *SOURCE_ORDER_COLUMNS,
        "report_date",
        "record_no",
        col("circle_name").alias("circle"),
        col("division_name").alias("division"),
        col("gss_pss_name").alias("substation"),
        col("feeder_name").alias("feeder"),
    ]


def _state_columns(report: str) -> list[str | Column]:
    return [
        "isolation_type",
        "status",
        is_live("status", report).alias("is_live"),
        col("_consumers").alias("consumers"),
        col("_load_mw").alias("load_mw"),
    ]
