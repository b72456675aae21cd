"""Compare Spark results against reference SQL queries."""

import math
import os

import duckdb
import pyarrow as pa

from outagelens.queries import plain_sql
from outagelens.sources.schemas import SCHEMAS


class Expected:
    """Compute expected results for a data directory in DuckDB, materializing each named statement once."""

    def __init__(self, data_dir):
        self._database = duckdb.connect()
        self._built = set()
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            self._database.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{path_glob}')"
            )

    def table(self, name) -> pa.Table:
        return self.query(f"FROM {name}", uses=[name])

    def query(self, sql, uses=()) -> pa.Table:
        for dependency in (
            dep for name in uses for dep in plain_sql.resolve_build_order(name)
        ):
            if dependency not in self._built:
                self._database.execute(
                    f"CREATE TABLE {dependency} AS {plain_sql.get_statement_body(dependency)}"
                )
                self._built.add(dependency)
        return pa.table(self._database.sql(sql))

    def rows(self, sql, *uses) -> list[tuple]:
        return as_tuples(self.query(sql, uses))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(as_tuples(selected_df.toArrow()), key=_sort_key)


def get_physical_plan(df) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    sql_utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(as_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return value is not None, (
        float(f"{value:.7g}") if isinstance(value, float) else value
    )
