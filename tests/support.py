"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from broadsheet.sources.inputs import SCHEMAS

_ARROW_TYPES = dict(
    bigint="int64", int="int32", timestamp_ntz="timestamp[us]", date="date32"
)

parse_timestamp = datetime.fromisoformat


def create_arrow_table(name, rows):
    """Build an Arrow table from dicts using the schema of input `name`. Missing fields are null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES.get(dtype, dtype) for column, dtype in columns}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_input_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


class InputTables:
    """A directory of test input tables, written as one Parquet file per batch."""

    def __init__(self, folder):
        self.dir = str(folder)
        self._rows = {}

    def deliver(self, name, rows):
        table_dir = Path(self.dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = create_arrow_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
        self._rows.setdefault(name, []).extend(table.to_pylist())
        return self

    def __getitem__(self, name):
        return self._rows[name]

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in self._rows:
                file_glob = f"{self.dir}/{name}.parquet/*.parquet"
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_glob}'")
            return connection.execute(query).fetchall()


def assert_rows_equal(actual_df, expected):
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""

    def count_rows(rows):
        return Counter(
            tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in rows
        )

    actual_counts = count_rows(actual_df.collect())
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def write_files(root, files):
    for key, body in files.items():
        Path(root, key).parent.mkdir(parents=True, exist_ok=True)
        Path(root, key).write_bytes(body)


def read_files(root):
    paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
