"""Helpers for building input directories and comparing results."""

import csv
import importlib
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskroute.schemas import INPUT_SCHEMAS
from deskroute.sources.inputs import create_small_df


def write_rows(path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of an input table; omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def write_inputs(input_dir, **tables) -> str:
    """Write all input tables from lists of dicts and return the directory; omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(f"{input_dir}/{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def get_reference_sql(job) -> str | None:
    """Return the job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_duckdb_query(input_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in an input directory."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate_expression(
    spark, expression, values: list, data_type: str = "string"
) -> list:
    """Load the values into a ``value`` column and return the expression's result for each row."""
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def read_parquet_rows(path) -> list[dict]:
    """Read all rows from a Parquet directory without Spark."""
    return pq.read_table(path).to_pylist()


def read_csv_rows(path) -> list[dict]:
    """Read all rows from a CSV directory without Spark."""
    rows = []
    for part_path in sorted(Path(path).glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            map(_same_value, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
