"""Read input tables, each stored in ``data_dir`` as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from outagelens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # The file stream source rejects a single file's path, but accepts a glob that matches only it.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    # By default Spark would ignore files that are a week older than the newest.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path_glob)
