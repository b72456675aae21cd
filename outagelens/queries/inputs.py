"""Accessors for the raw and prepared input tables, and defaults shared by the queries."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from outagelens.operators import prepare
from outagelens.operators.runs import get_current_runs_and_rows
from outagelens.sources.tables import read_table

# Fixed defaults for callers that pass no date or time, so results never depend on the system clock.
DEFAULT_AS_OF = datetime(2024, 4, 15, 0, 5)
DEFAULT_TODAY = date(2024, 4, 14)
DEFAULT_CUTOFF = date(2024, 4, 1)
DEFAULT_RISK_CUTOFF = date(2024, 4, 8)


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the input tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def raw_archive(self) -> tuple[DataFrame, DataFrame]:
        """Return the raw permit rows and the raw trip rows."""
        return self.table("permit_rows"), self.table("trip_rows")

    def decoded_runs(self) -> tuple[DataFrame, DataFrame]:
        """Return the listing of landed files and their decoded rows."""
        return self.table("report_files"), self.table("sheet_rows")

    def current_runs(self) -> tuple[DataFrame, DataFrame]:
        """Return the current run per feed and day, and the rows of the files those runs use."""
        return get_current_runs_and_rows(*self.decoded_runs())

    def permits(self) -> DataFrame:
        """Return the prepared permits."""
        return prepare.prepare_permits(self.table("permit_rows"))

    def permits_with_end(self) -> DataFrame:
        """Return the prepared permits with their end (permit return) timestamps."""
        return prepare.prepare_permits_with_end(self.table("permit_rows"))

    def trips(self) -> DataFrame:
        """Return the prepared trips."""
        return prepare.prepare_trips(self.table("trip_rows"))

    def outages(self) -> DataFrame:
        """Return the union of the prepared permits and trips."""
        return prepare.prepare_outages(*self.raw_archive())
