"""Read a landing folder of downloaded reports as a table of file metadata.

Downloads are expected under ``feed=<n>/report_date=<yyyy-mm-dd>/run_id=<n>/report=<kind>/``. The
result has the schema of the ``workbooks`` table, with ``size_bytes`` in place of ``content``.
Every workbook job accepts either schema.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract,
    row_number,
    xxhash64,
)

from outagelens.plans.reuse import materialize
from outagelens.sources.folders import Folder
from outagelens.sources.listing import (
    list_files,
    create_path_df,
    repartition_folders,
    subfolders,
)


def read_landing(
    spark: SparkSession,
    landing: str,
    days: Collection[date] | None = None,
    newest_days: int | None = None,
) -> DataFrame:
    """List the files currently in a landing folder, including empty ones, without opening them.

    Listing runs on the executors, one feed-day partition at a time. ``days`` prunes the listing to
    the given dates, and ``newest_days`` limits it to the latest N dates of each feed.
    """
    root = Folder(spark, landing)
    if not root.has("."):
        raise FileNotFoundError(f"There is no landing folder {landing}.")
    feed_folders = subfolders(create_path_df(spark, [root.uri]))
    if days is None:
        day_folders = subfolders(repartition_folders(feed_folders)).filter(
            r"path RLIKE r'/report_date=[\d-]+$'"
        )
    else:
        suffixes = lit(sorted({f"/report_date={day}" for day in days})).cast(
            "array<string>"
        )
        day_folders = feed_folders.withColumn("name", explode(suffixes)).selectExpr(
            "path || name AS path"
        )
    if newest_days is not None:
        feed_window = Window.partitionBy(regexp_extract("path", ".*/", 0)).orderBy(
            desc("path")
        )
        ranked = day_folders.withColumn("age", row_number().over(feed_window))
        day_folders = ranked.filter(col("age") <= newest_days)
    return materialize(_add_file_metadata(list_files(day_folders)))


def is_download_complete() -> Column:
    """Return a predicate that is true when ``path`` is a fully downloaded workbook."""
    path = col("path")
    return path.contains(".xls") & ~path.endswith(".crdownload")


def _add_file_metadata(files: DataFrame) -> DataFrame:
    """Derive the file ID and partition values from each path, dropping files without a run key.

    The ID includes the size, so a file listed mid-download is treated as new once it has grown.
    """

    def extract_partition_value(name: str, data_type: str) -> Column:
        value = regexp_extract("path", rf".*/{name}=([^/]+)/", 1)
        return nullif(value, lit("")).try_cast(data_type)

    # Modification times are in UTC, truncated to milliseconds. The copy number in a name like
    # "permits (1).xlsx" is added as microseconds to break ties in favor of the repeat download.
    copy_number_expr = r"int('0' || regexp_extract(path, r'\((\d{1,3})\)\.[^/]*$', 1))"
    micros_expr = f"modified_nanos div 1000000 * 1000 + {copy_number_expr}"
    modified_at = expr(
        f"timestampadd(MICROSECOND, {micros_expr}, TIMESTAMP_NTZ'1970-01-01')"
    )
    return files.select(
        xxhash64("path", "size_bytes").alias("file_id"),
        "path",
        extract_partition_value("feed", "bigint").alias("feed_id"),
        extract_partition_value("report_date", "date").alias("report_date"),
        extract_partition_value("run_id", "bigint").alias("run_id"),
        extract_partition_value("report", "string").alias("report"),
        modified_at.alias("modified_at"),
        "size_bytes",
    ).dropna(subset=["feed_id", "report_date", "run_id"])
