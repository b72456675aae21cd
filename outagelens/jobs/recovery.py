"""Load the archive, quarantine rows with unparseable dates, and reprocess them later.

When an export switches to a new date format, its rows are quarantined with all their cells.
Supplying that format recovers them from the quarantine without re-reading the exports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from outagelens.jobs.archive import report_dates, write_prepared
from outagelens.operators.prepare import (
    prepare_permits,
    prepare_trips,
    union_reports,
    with_event_time,
)
from outagelens.operators.quality import find_undated_rows
from outagelens.plans.reuse import (
    materialize,
    materialize_all,
    prevent_inlining,
    temporary_steps,
)
from outagelens.reports import ARCHIVE_ROW_KEY, PERMIT, REPORTS, TRIP
from outagelens.sources.schemas import CELL_COLUMNS
from outagelens.sources.store import Edition, Store

# Each day has two partitions, so one commit can append to the first and overwrite the second.
_PREPARED, _QUARANTINED = _STATES = ["prepared", "quarantined"]
_TABLES = ("permits", "trips")


def open_archive_store(spark: SparkSession, output: str) -> Store:
    """Open the store of prepared ``permits`` and ``trips`` and quarantined ``undated`` rows.

    In a prepared row, ``form`` is the additional date format that parsed its event time, if any,
    and ``recovered`` tells whether the row came from the quarantine.
    """
    partition_columns = dict.fromkeys([*_TABLES, "undated"], ["report_date"])
    return Store(spark, output, ["report_date", "state"], partition_columns)


def load_archive(
    raw_permits: DataFrame,
    raw_trips: DataFrame,
    output: str,
    date_forms: Sequence[str] = (),
) -> Store:
    """Overwrite the report dates in the raw input. Each row is either prepared or quarantined."""
    store = open_archive_store(raw_permits.sparkSession, output)
    update = store.begin()
    prepared = _prepare_tables(raw_permits, raw_trips, date_forms, recovered=False)
    write_prepared(update, dict(zip(_TABLES, prepared)))
    update.write(
        {"undated": _build_quarantine_rows(raw_permits, raw_trips, date_forms)},
        clustered=True,
    )
    update.replace(_build_slice_keys(report_dates(raw_permits, raw_trips)))
    return store


@temporary_steps()
def recover_undated(store: Store, date_forms: Sequence[str]) -> Edition:
    """Move the quarantined rows that ``date_forms`` can parse into the prepared tables.

    Only the quarantine is read, and previously loaded files aren't rewritten. The move is one
    atomic commit, so a rerun never loses or duplicates rows, even after an interruption.
    """
    update = store.begin()
    previous = update.previous or store.published()
    quarantine = previous.read("undated")
    raw_tables = [_restore_raw_rows(quarantine, report) for report in REPORTS]
    recovered = materialize_all(
        *_prepare_tables(*raw_tables, date_forms, recovered=True)
    )
    days = materialize(report_dates(*recovered))
    if days.isEmpty():
        return previous

    write_prepared(update, dict(zip(_TABLES, recovered)))
    permits, trips = (
        _filter_still_undated(quarantine, report, date_forms) for report in REPORTS
    )
    still_undated = (
        permits.union(trips)
        .join(days, "report_date", "left_semi")
        .select(quarantine.columns)
    )
    update.commit(
        _build_slice_keys(days),
        {"undated": still_undated},
        adds=col("state") == _PREPARED,
    )
    return store.published()


def get_row_outcomes(edition: Edition) -> DataFrame:
    """Return each raw row's outcome (``loaded``, ``recovered`` or ``undated``) and time columns."""
    prepared = union_reports(*map(edition.read, _TABLES)).selectExpr(
        *ARCHIVE_ROW_KEY,
        "if(recovered, 'recovered', 'loaded') AS outcome",
        *("form", "event_ts", "duration_min", "shift", "hour"),
    )
    undated = edition.read("undated").selectExpr(
        *ARCHIVE_ROW_KEY, "'undated' AS outcome"
    )
    return prepared.unionByName(undated, allowMissingColumns=True)


def _prepare_tables(
    raw_permits: DataFrame,
    raw_trips: DataFrame,
    date_forms: Sequence[str],
    recovered: bool,
) -> list[DataFrame]:
    extra_columns = [
        "form",
        lit(recovered).alias("recovered"),
        lit(_PREPARED).alias("state"),
    ]
    permits = prepare_permits(raw_permits, extra_columns, date_forms)
    return [permits, prepare_trips(raw_trips, extra_columns, date_forms)]


def _build_quarantine_rows(
    raw_permits: DataFrame, raw_trips: DataFrame, date_forms: Sequence[str]
) -> DataFrame:
    permits = find_undated_rows(raw_permits, PERMIT, date_forms)
    trips = find_undated_rows(raw_trips, TRIP, date_forms)
    return union_reports(permits, trips).withColumn("state", lit(_QUARANTINED))


def _filter_still_undated(
    quarantine: DataFrame, report: str, date_forms: Sequence[str]
) -> DataFrame:
    """Return a report's quarantined rows that no format parses. Only time cells are extracted."""
    parsed = prevent_inlining(
        with_event_time(_restore_raw_rows(quarantine, report), report, date_forms),
        "event_ts",
    )
    return parsed.filter("event_ts IS NULL").select(quarantine.columns)


def _restore_raw_rows(quarantine: DataFrame, report: str) -> DataFrame:
    """Return a report's quarantined rows with their original archive columns restored."""
    cells = (col("cells")[name].alias(name) for name in CELL_COLUMNS[report])
    return quarantine.filter(col("report") == report).select("*", *cells)


def _build_slice_keys(days: DataFrame) -> DataFrame:
    return days.withColumn("state", explode(lit(_STATES)))
