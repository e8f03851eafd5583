"""Helpers shared by the tests."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from homemarket.functions import quoted
from homemarket.queries.definitions import expand_common_subqueries
from homemarket.session import create_small_dataframe
from homemarket.settings import (
    EXPORT_PART_BYTES,
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    SMALL_INPUT_BYTES,
)
from homemarket.sources.warehouse import RECORD_SCHEMA, TABLE_SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# These columns depend on floating-point operation order, so a rounding tie can change their last decimal place.
_ROUNDING_TOLERANCES = {"avg_close_to_original_list_ratio": 1e-4} | dict.fromkeys(
    ("p25", "p50", "p75", "p90", "p95"), 1e-2
)

# Each example is a whole table and triggers a Spark job, so generate only a few and disable shrinking.
FEW_EXAMPLES_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

# Lower the thresholds so that a few rows exercise the code paths meant for billions of rows.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES.key: -1,
    MAX_GROUP_ROWS.key: 8,
    EXPORT_PART_BYTES.key: 600,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
NO_BROADCAST_CONF = LARGE_INPUT_CONF | {
    MAX_BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# A synthetic sale record with no data quality issues.
DEFAULT_SALE = {
    "exported_at": datetime(2025, 3, 31, 23, 30),
    "mls_status": "Closed",
    "property_type": "Residential",
    "property_sub_type": "Condominium",
    "city": "Alder",
    "county_or_parish": "North",
    "postal_code": "90001",
    "listing_contract_date": "2025-01-10",
    "purchase_contract_date": "2025-02-01",
    "close_date": "2025-03-05",
    "original_list_price": 500_000.0,
    "list_price": 500_000.0,
    "close_price": 500_000.0,
    "living_area": 1000.0,
    "days_on_market": 22.0,
    "latitude": 34.0,
    "longitude": -118.0,
}


@contextmanager
def configured(spark: SparkSession, changes: dict):
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(","))
    )


def make_records(changes: Iterable[dict]) -> list[dict]:
    """Build one default sale record per dict of overrides, numbering row IDs and listing keys from 1."""
    return [
        {"row_id": n, "listing_key": n, **DEFAULT_SALE, **overrides}
        for n, overrides in enumerate(changes, start=1)
    ]


def make_records_df(spark: SparkSession, *changes: dict) -> DataFrame:
    columns = _arrow_schema(RECORD_SCHEMA).names
    return create_small_dataframe(
        spark,
        [
            [record.get(column) for column in columns]
            for record in make_records(changes)
        ],
        RECORD_SCHEMA,
    )


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, _arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_warehouse(folder: Path, **tables: list[dict]) -> str:
    """Write a warehouse with the given rows and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            Path(table_path(str(folder), table_name)),
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str], encoding: str = "latin-1") -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode(encoding))
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order, nulls first."""
    return sort_rows(
        tuple(row)
        for row in (df.select(*map(quoted, columns)) if columns else df).collect()
    )


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(tuples, key=sort_key)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect(warehouse: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the warehouse tables registered as views."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(warehouse, table_name)).create_view(
            table_name
        )
    return connection


def run_duckdb_query(sql: str, warehouse: str) -> pd.DataFrame:
    with connect(warehouse) as connection:
        return connection.sql(expand_common_subqueries(sql)).df()


def assert_matches_sql(result_df: DataFrame, sql: str, warehouse: str) -> None:
    """Assert that the columns and rows match the SQL result, ignoring order and comparing floats to nine digits."""
    with connect(warehouse) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = sort_rows(relation.fetchall())
    assert sorted(result_df.columns) == sorted(columns)
    actual = rows(result_df, *columns)
    assert len(actual) == len(
        expected
    ), f"some rows on one side only: {list(set(actual) ^ set(expected))[:5]}"
    rounding_ties = 0
    for actual_row, expected_row in zip(actual, expected):
        for column, a, b in zip(columns, actual_row, expected_row):
            assert type(a) is type(
                b
            ), f"{column} differs in type: {actual_row} != {expected_row}"
            if (
                a == b
                or isinstance(a, float)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            ):
                continue
            is_rounding_tie = column in _ROUNDING_TOLERANCES and math.isclose(
                abs(a - b), _ROUNDING_TOLERANCES[column], rel_tol=1e-3
            )
            assert is_rounding_tie, f"{column} differs: {actual_row} != {expected_row}"
            rounding_ties += 1
    assert rounding_ties <= 2 + len(actual) // 1000
