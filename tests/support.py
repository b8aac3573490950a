"""Helpers for building small test tables and comparing results as multisets."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.crosscheck import build_standalone_sql
from tallyard.entities import ENTITIES, LINES
from tallyard.sources.tables import APPROVAL_LIMITS, LANDED_FILES, LINE_UPDATES

# Disable automatic broadcast joins and partition coalescing so small tables behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

SCHEMAS = {
    entity.name: pa.schema(dict.fromkeys(entity.columns, pa.string()))
    for entity in ENTITIES
}
SCHEMAS[LINE_UPDATES] = SCHEMAS[LINES.name].append(
    pa.field("extract_date", pa.date32())
)
SCHEMAS[APPROVAL_LIMITS] = pa.schema(
    {
        "limit_id": pa.int64(),
        "dept_id": pa.string(),
        "valid_from": pa.date32(),
        "limit_amount": pa.int64(),
    }
)
SCHEMAS[LANDED_FILES] = pa.schema(
    {
        "file_id": pa.int64(),
        "drop_date": pa.date32(),
        **dict.fromkeys(["entity", "delimiter", "encoding"], pa.string()),
        "content": pa.binary(),
    }
)


def add_file(folder, table_name, records):
    """Append dict records to a raw table as one Parquet file and return its path. Missing columns are null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write under a hidden name, then rename, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMAS[table_name]), table_dir / "_arriving"
    )
    return (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder, tables, num_files=3):
    """Write every raw table, distributing rows round-robin across files. Tables not in `tables` are empty."""
    for name in SCHEMAS:
        for offset in range(num_files):
            add_file(folder, name, tables.get(name, [])[offset::num_files])
    return str(folder)


def query(folder, statement):
    """Run DuckDB SQL against the raw tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def row_multiset(table):
    return Counter(rows(table))


def to_pandas_df(df):
    return df.toArrow().to_pandas(date_as_object=False)


def query_to_pandas(folder, statement):
    """Run SQL that may reference the cross-check queries as tables and return a pandas DataFrame."""
    return query(folder, build_standalone_sql(statement)).to_pandas(
        date_as_object=False
    )


def assert_frequencies(values, weights):
    """Assert that each count is within five standard deviations, plus five, of expected and no unweighted value occurs."""
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert counts and all(weights.get(value) for value in counts)
    for value, weight in weights.items():
        expected = counts.total() * weight / total_weight
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - weight / total_weight)) + 5
        ), value


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    actual_values, expected_values = (
        row_multiset(table.drop_columns(float_columns)) for table in (actual, expected)
    )
    assert (
        list(actual_values - expected_values)[:3],
        list(expected_values - actual_values)[:3],
    ) == ([], [])
    sort_keys = [
        (name, "ascending")
        for name in expected.column_names
        if name not in float_columns
    ]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9)
