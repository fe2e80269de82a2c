"""Helpers for comparing results with each other and with reference SQL queries."""

from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa

from basketwise.sources.schemas import COLUMNS


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def lists(df, key_col="customer_id", value_col="item_id"):
    """Return a dict mapping each key to its values in rank order."""
    grouped = defaultdict(list)
    for key, _, value in rows(df, key_col, "rank", value_col):
        grouped[key].append(value)
    return dict(grouped)
