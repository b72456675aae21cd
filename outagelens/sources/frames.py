"""Adapt exports that are already loaded as DataFrames, e.g. from a CSV file or database table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit


def to_sheet_tables(
    export_df: DataFrame, report: str, row_number: str, file_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Build ``files`` and ``sheet_rows`` for ``conform_report``, using column names as headers.

    DataFrames are unordered, so ``row_number`` names an extra ordering column, which is excluded
    from the cells. Columns are selected by position, so any header is safe, including duplicates.
    """
    row_number_index = export_df.columns.index(row_number)
    cell_indices = [i for i in range(len(export_df.columns)) if i != row_number_index]
    file_id_col = lit(file_id).cast("long").alias("file_id")

    files = export_df.sparkSession.range(1, numPartitions=1).select(
        file_id_col,
        lit(report).alias("report"),
        lit([export_df.columns[i] for i in cell_indices]).alias("headers"),
    )
    rows = export_df.toDF(*(f"_{i}" for i in range(len(export_df.columns)))).select(
        file_id_col,
        col(f"_{row_number_index}").cast("long").alias("source_row"),
        array(*(col(f"_{i}").cast("string") for i in cell_indices)).alias("cells"),
    )
    return files, rows
