"""The two report types and the key columns that identify their rows, runs and days."""

PERMIT = "permit"
TRIP = "trip"
REPORTS = (PERMIT, TRIP)

# The status that marks a record as still active, by report type.
LIVE_STATUS = {PERMIT: "ISSUED", TRIP: "LIVE"}

# An archived row's position in its export. Sorting by these columns restores source order.
SOURCE_ORDER_COLUMNS = ("source_file", "source_row")
ARCHIVE_ROW_KEY = ("report", *SOURCE_ORDER_COLUMNS)

# A feed is an account whose reports are fetched; a run is one fetch of its day-to-date data.
FEED_DAY_KEY = ("feed_id", "report_date")
RUN_KEY = (*FEED_DAY_KEY, "run_id")

# The same keys in the order used by stored output, with the date first.
DAY_FEED_KEY = ("report_date", "feed_id")
DAY_FEED_RUN_KEY = (*DAY_FEED_KEY, "run_id")

# Dashboard filter columns, from coarsest to finest.
FILTER_COLUMNS = ("circle", "division", "isolation_type")

# Column and row limits for a detail table.
DETAIL_MAX_COLUMNS = 12
DETAIL_MAX_ROWS = 500

# Splits the rows of a very large export into chunks small enough for a single task to write.
SHEET_CHUNK_EXPR = f"source_row div {1 << 17}"
