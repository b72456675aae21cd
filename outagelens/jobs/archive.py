"""Tables and exports built from the archive, refreshed one report date at a time."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, explode, lit

from outagelens.functions.clock import timestamp_ntz_literal
from outagelens.operators.charts import CHARTS
from outagelens.operators.drilldown import DISPLAY_COLUMNS
from outagelens.operators.export import to_json_records
from outagelens.operators.kpis import compute_kpis_by
from outagelens.operators.options import filter_options
from outagelens.operators.prepare import (
    ARCHIVE_ROLES,
    prepare_outages,
    prepare_permits,
    prepare_trips,
    source_cells,
    union_reports,
)
from outagelens.operators.quality import find_undated_rows
from outagelens.operators.sketches import daily_feeder_sketches
from outagelens.plans.joins import union_with_label
from outagelens.plans.reuse import materialize, temporary_steps
from outagelens.reports import FILTER_COLUMNS, PERMIT, REPORTS, TRIP
from outagelens.sources.store import Store, Update

ROW_GROUP_BYTES = 2 << 20

_DAY_KEY = ["report_date"]
# Sizes the Bloom filters for the worst case, in which each stored row has a value of its own.
_MIN_ROW_BYTES = 32
_DASHBOARD_DATASETS = ("permits", "trips", "kpi_summary", "filter_options", *CHARTS)


def open_daily_store(spark: SparkSession, output: str) -> Store:
    """The output of any job in this module but the JSON export: datasets by report date."""
    return Store(
        spark,
        output,
        keys=_DAY_KEY,
        folders=dict.fromkeys(_DASHBOARD_DATASETS, _DAY_KEY),
    )


def report_dates(*raw_tables: DataFrame) -> DataFrame:
    """The report dates that occur in any of the raw tables, be their rows usable or not."""
    return reduce(
        DataFrame.union, (raw.select(*_DAY_KEY) for raw in raw_tables)
    ).distinct()


def load_permits(
    raw: DataFrame, output: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> Store:
    """Replace the given report dates of the prepared ``permits`` table."""
    return _load_daily_partitions(
        raw, output, {"permits": prepare_permits(raw)}, row_group_bytes
    )


def load_trips(
    raw: DataFrame, output: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> Store:
    """Replace the given report dates of the prepared ``trips`` table."""
    return _load_daily_partitions(
        raw, output, {"trips": prepare_trips(raw)}, row_group_bytes
    )


def _load_daily_partitions(
    raw: DataFrame, output: str, prepared: Mapping[str, DataFrame], row_group_bytes: int
) -> Store:
    store = open_daily_store(raw.sparkSession, output)
    update = store.begin()
    write_prepared(update, prepared, row_group_bytes)
    update.replace(report_dates(raw))
    return store


def write_prepared(
    update: Update,
    tables: Mapping[str, DataFrame],
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Write prepared tables in such a way that a selection can skip most of each file.

    Exports come day by day, so their rows go from scan to file without a shuffle. On the way they
    are sorted by the three filters and cut into small row groups. A row group's range of values
    rules it out for other circles. Divisions and isolation types recur throughout a file, and are
    ruled out by the group's dictionary. Where the values are too varied for one, Parquet writes a
    Bloom filter instead.
    """
    options = {"parquet.block.size": row_group_bytes}
    distinct = row_group_bytes // _MIN_ROW_BYTES
    for column in FILTER_COLUMNS:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = distinct
    ordered = {
        name: rows.sortWithinPartitions(*_DAY_KEY, *FILTER_COLUMNS)
        for name, rows in tables.items()
    }
    update.write(ordered, clustered=True, options=options)


def quarantine_undated(
    raw_permits: DataFrame, raw_trips: DataFrame, output: str
) -> Store:
    """Keep the rows that preparation drops in the table ``undated``, so that they can be fixed."""
    undated = union_reports(
        find_undated_rows(raw_permits, PERMIT), find_undated_rows(raw_trips, TRIP)
    )
    return _overwrite_daily_partitions(
        output, report_dates(raw_permits, raw_trips), {"undated": undated}
    )


def summarize_feeders(
    raw_permits: DataFrame, raw_trips: DataFrame, output: str
) -> Store:
    """Keep daily ``sketches`` of the feeders with outages, from which any period is answered."""
    sketches = daily_feeder_sketches(prepare_outages(raw_permits, raw_trips))
    return _overwrite_daily_partitions(
        output, report_dates(raw_permits, raw_trips), {"sketches": sketches}
    )


def _overwrite_daily_partitions(
    output: str, days: DataFrame, datasets: Mapping[str, DataFrame]
) -> Store:
    store = open_daily_store(days.sparkSession, output)
    store.begin().replace(days, datasets)
    return store


def open_json_store(spark: SparkSession, output: str) -> Store:
    """The output of ``export_json``: the dataset ``records``, with one folder per report."""
    return Store(
        spark, output, ["report"], folders={"records": ["report"]}, file_format="text"
    )


def export_json(
    raw_permits: DataFrame, raw_trips: DataFrame, output: str, compression: str = "none"
) -> DataFrame:
    """Replace the export of all clean records as UTF-8 JSON lines, and return the records.

    Every line repeats all member names, so a ``compression`` such as ``gzip`` saves most bytes.
    """
    spark = raw_permits.sparkSession
    permits = to_json_records(
        prepare_permits(raw_permits, keep=[source_cells(PERMIT)]), PERMIT
    )
    trips = to_json_records(prepare_trips(raw_trips, keep=[source_cells(TRIP)]), TRIP)
    records = materialize(union_reports(permits, trips), compact=True)
    reports = spark.range(1, numPartitions=1).select(
        explode(lit([*REPORTS])).alias("report")
    )
    update = open_json_store(spark, output).begin()
    options = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    update.write(
        {"records": records.select("json", "report")}, clustered=True, options=options
    )
    update.replace(reports)
    return records


@temporary_steps()
def write_dashboard_tables(
    raw_permits: DataFrame, raw_trips: DataFrame, output: str, as_of: datetime
) -> Store:
    """Save everything the dashboard shows for each report date: records, figures, options, charts.

    The raw rows are cleaned once; all other datasets are computed from the records as written. The
    manifest notes each day's row counts, role maps, detail columns and ``as_of``.
    """
    store = open_daily_store(raw_permits.sparkSession, output)
    update = store.begin()
    records = {
        "permits": prepare_permits(raw_permits, keep=[source_cells(PERMIT)]),
        "trips": prepare_trips(raw_trips, keep=[source_cells(TRIP)]),
    }
    write_prepared(update, records)

    permits, trips = (update.written(name).drop("cells") for name in records)
    days = materialize(report_dates(raw_permits, raw_trips))
    summaries = {
        "kpi_summary": compute_kpis_by(
            union_reports(permits, trips), _DAY_KEY, groups=days
        ),
        "filter_options": filter_options(permits, _DAY_KEY),
        **{name: chart(permits, _DAY_KEY) for name, chart in CHARTS.items()},
    }
    update.write(summaries)

    notes = {
        "as_of": timestamp_ntz_literal(as_of),
        "roles": _map_literal(
            {report: _map_literal(ARCHIVE_ROLES[report]) for report in REPORTS}
        ),
        "detail_columns": _map_literal(
            {report: [*DISPLAY_COLUMNS[report]] for report in REPORTS}
        ),
    }
    update.replace(_count_written_rows(update, days).withColumns(notes))
    return store


def _count_written_rows(update: Update, days: DataFrame) -> DataFrame:
    """For each day, ``n_rows``: a map from each dataset to the rows that reading it back gives."""
    written = {
        name: update.written(name).select(*_DAY_KEY) for name in _DASHBOARD_DATASETS
    }
    rows = union_with_label(written, "dataset").unionByName(
        days, allowMissingColumns=True
    )
    n_rows = _map_literal({name: count_if(col("dataset") == name) for name in written})
    return rows.groupBy(*_DAY_KEY).agg(n_rows.alias("n_rows"))


def get_dataset_sizes(store: Store) -> DataFrame:
    """The manifest of ``write_dashboard_tables`` with one row per report date and dataset."""
    sizes = explode("n_rows").alias("dataset", "n_rows")
    return store.published().manifest.select(*_DAY_KEY, sizes, "as_of")


def _map_literal(entries: Mapping[str, object]) -> Column:
    return create_map(*(lit(item) for entry in entries.items() for item in entry))
