"""Test helpers for building small tables and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sunledger.plans.statements import inline_shared_relations
from sunledger.schema import TABLE_SCHEMAS
from sunledger.sources.arrow import arrow_schema


def create_arrow_table(table_name, rows):
    """Build an input table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def append_file(folder, table_name, rows):
    """Append a Parquet file to a table stored as a directory."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_dicts(df, *sort_columns):
    """Collect a DataFrame's rows as dicts, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_tuples(df, *columns):
    """Collect the given columns of a DataFrame as sorted tuples."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    return sorted(rows, key=_sort_key)


def run_sql(folder, sql):
    """Run DuckDB SQL over the tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def query(folder, sql):
    """Run DuckDB SQL with the shared relations inlined and return a pandas DataFrame."""
    return run_sql(folder, inline_shared_relations(sql)).to_pandas()


def copy_with_replacements(folder, target_dir, **replacements):
    """Copy a data directory, replacing the given tables with SQL results over the original data."""
    Path(target_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        table = run_sql(folder, replacements.get(table_name, f"FROM {table_name}"))
        pq.write_table(table, f"{target_dir}/{table_name}.parquet")
    return str(target_dir)


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match in columns, types and rows, up to rounding and row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [table[field.name].to_pylist() for field in fields_floats_last]
    for field, values in zip(fields_floats_last, columns):
        if field.name.endswith("_json"):
            values[:] = [
                text and json.dumps(json.loads(text), sort_keys=True) for text in values
            ]
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
