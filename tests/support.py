"""Test helpers for running reference SQL in DuckDB and comparing results."""

import functools
import math
from datetime import datetime

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eralens.queries.sql_parts import ERA_RECORDS
from eralens.sources.tables import SCHEMAS


@functools.cache
def _connect_duckdb(tables):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.sql(f"CREATE TABLE {name} AS FROM '{tables}/{name}.parquet'")
    return connection


def run_duckdb_query(tables, statement):
    """Run a DuckDB statement against a directory of tables and return the rows as dicts."""
    return _connect_duckdb(str(tables)).sql(statement).to_arrow_table().to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def group_rows(rows, *keys):
    """Group rows into a dict keyed by one column's value, or by a tuple for multiple columns."""
    groups = {}
    for row in collect_rows(rows):
        group_key = tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        groups.setdefault(group_key, []).append(row)
    return groups


def to_matrix(rows, column="features"):
    return np.array([row[column] for row in rows])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order. Doubles may differ by `tolerance`; NaN equals NaN."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _row_sort_key(row):
    """Sort on the exact values first, so that rounding cannot change which rows are paired."""
    exact, inexact = [], []
    for value in row.values():
        is_inexact = isinstance(value, (float, list))
        value = value.timestamp() if isinstance(value, datetime) else value
        exact.append("" if is_inexact else repr(value))
        inexact.append(f"{value + 0.0:.6g}" if isinstance(value, float) else "")
    return exact, inexact


def _values_match(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        if math.isnan(actual) or math.isnan(expected):
            return math.isnan(actual) and math.isnan(expected)
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def write_lines(path, *lines):
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def read_output_lines(output_dir):
    """Return the sorted lines of all part files under a directory."""
    return sorted(
        line
        for path in output_dir.rglob("part-*")
        for line in path.read_text().splitlines()
    )


def load_era_matrices(tables):
    """Load each era's finite feature vectors as a matrix from a directory of tables."""
    rows_by_era = group_rows(run_duckdb_query(tables, ERA_RECORDS), "era")
    return {era: to_matrix(rows) for era, rows in rows_by_era.items()}


def create_records_df(spark, era_matrices, targets=None):
    """Create a records DataFrame from one feature matrix per era."""
    era_vectors = [
        (era, vector)
        for era, matrix in era_matrices.items()
        for vector in matrix.tolist()
    ]
    targets = [None] * len(era_vectors) if targets is None else targets
    rows = [
        (n, f"r{n}", *era_vector, targets[n])
        for n, era_vector in enumerate(era_vectors)
    ]
    schema = "row_id bigint, id string, era string, features array<double>, target int"
    return create_df(spark, rows, schema)
