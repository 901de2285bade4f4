"""Helpers for comparing a DataFrame with the result of a reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekeep.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and using a tolerance for floats."""
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left, right = (
            table[field.name].combine_chunks() for table in (actual, expected)
        )
        if pa.types.is_floating(field.type):
            assert left.is_null() == right.is_null(), field.name
            np.testing.assert_allclose(
                left.drop_null(),
                right.drop_null(),
                rtol=1e-8,
                atol=1e-6,
                err_msg=field.name,
            )
        elif left != right:
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(left, right)) if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_keys = [
        (name, "ascending") for name, dtype in fields if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)
