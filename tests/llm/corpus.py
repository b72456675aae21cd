"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "kept",
    "count",
    "name",
    "value",
    "bucket",
    "seed",
    "number",
    "a.b",
]

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n", "a"),
    (4, "one two three four", "b"),
    (4, "one two three four", "b"),
    (4, "the same id with another text", "b"),
    (None, "one two three four", None),
    (None, "no id, and café \N{SNOWMAN} \N{GRINNING FACE}", "a"),
]


def create_df(spark, rows, schema=SCHEMA, clashing=False):
    """Create a DataFrame from tuples, padding missing trailing values with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def generate_text(seed, num_words, vocabulary=2000, prefix="w"):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        f"{prefix}{int(vocabulary ** rng.random())}" for _ in range(num_words)
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, table_names, query):
    connection = duckdb.connect()
    for table_name in table_names.split():
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return sorted(connection.execute(query).fetchall())


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
