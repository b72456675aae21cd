"""Ingest new workbooks exactly once into a clean records table, quarantining corrupt files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from outagelens.operators.conform import RECORD_COLUMNS, conform_report
from outagelens.operators.runs import is_report_file
from outagelens.plans.reuse import materialize
from outagelens.reports import RUN_KEY
from outagelens.sources.offsets import handle_arrivals, offset_store
from outagelens.sources.store import Store
from outagelens.sources.workbooks import scan_workbooks
from outagelens.streaming import runner


def get_ingest_store(spark: SparkSession, output: str) -> Store:
    """Return the store for ``records``, ``quarantine`` (unreadable files) and ``ledger`` (all)."""
    return Store(
        spark, output, ["report_date"], folders={"records": ["report_date", "report"]}
    )


def start_ingest(
    workbooks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of workbooks."""
    store = get_ingest_store(workbooks.sparkSession, output)
    return runner.start(workbooks, lambda batch, _: ingest(batch, store), output, every)


def start_landing_ingest(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest the workbooks that arrive in a landing directory."""
    ingest_files = partial(ingest, store=get_ingest_store(spark, output))
    process_listing = partial(
        handle_arrivals, offsets=offset_store(spark, output), handle=ingest_files
    )
    return runner.watch_landing(spark, landing, process_listing, output, every)


def ingest(workbooks: DataFrame, store: Store) -> None:
    """Ingest the files that aren't in the ledger yet.

    Records, quarantine and ledger are committed atomically, so a file is either fully loaded and
    recorded in the ledger, or neither. This makes replays and duplicate deliveries idempotent.
    """
    update = store.begin()
    if update.previous:
        processed_files = update.previous.read(
            "ledger", workbooks.select("report_date").distinct()
        )
        workbooks = workbooks.join(processed_files, "file_id", "left_anti")

    scan = scan_workbooks(workbooks.filter(is_report_file()))
    listing = workbooks.select("file_id", "path", *RUN_KEY, "report")
    conformed = conform_report(
        listing.join(scan.readable, ["file_id", "path"]), scan.sheet_rows
    )
    records = materialize(conformed.select(*RUN_KEY, *RECORD_COLUMNS, "unbound"))

    files = listing.join(scan.files, ["file_id", "path"], "left")
    record_counts = records.groupBy("file_id").agg(
        count("*").alias("kept"), count_if("is_live").alias("live")
    )
    ledger = files.join(record_counts, "file_id", "left").selectExpr(
        "file_id",
        "path",
        "report_date",
        "report",
        """CASE WHEN error IS NOT NULL THEN 'unreadable'
                WHEN rows_read IS NOT NULL THEN 'loaded'
                ELSE 'ignored' END AS outcome""",
        "rows_read",
        "if(rows_read IS NULL, NULL, coalesce(kept, 0)) AS rows_kept",
        "if(rows_read IS NULL, NULL, coalesce(live, 0)) AS live_rows",
    )
    quarantine = files.filter("error IS NOT NULL").selectExpr(
        "file_id", "path", *RUN_KEY, "report", "error AS reason"
    )
    update.append(
        workbooks.select("report_date").distinct(),
        {"records": records, "quarantine": quarantine, "ledger": ledger},
    )
