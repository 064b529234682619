"""Test helpers for building small DataFrames and comparing results with DuckDB."""

import math
import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright import schemas


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts where missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def evaluate(spark: SparkSession, expression: Column, texts) -> list:
    """Evaluate an expression on the ``text`` column for each of ``texts``, preserving input order."""
    df = make_df(spark, "position int, text string", enumerate(texts)).select(
        "position", expression
    )
    return [value for _, value in sorted(df.collect(), key=lambda row: row.position)]


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the rows are evaluated."""
    return df.where(raise_error(lit("made to fail")).isNull())


def list_parquet_files(directory: Path | str) -> list[Path]:
    """Recursively list the Parquet files under ``directory``."""
    return sorted(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def write_files(
    directory: Path, files: dict[str, str], arrived_at: float = 1_700_000_000
) -> str:
    """Write text files with modification times one second apart, in the given order."""
    directory.mkdir(parents=True, exist_ok=True)
    for index, (name, content) in enumerate(files.items()):
        (directory / name).write_bytes(content.encode())
        os.utime(directory / name, (arrived_at + index, arrived_at + index))
    return str(directory)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, within floating-point tolerance."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    extra, missing = Counter(_to_tuples(actual)), Counter(_to_tuples(expected))
    extra, missing = extra - missing, missing - extra
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key) for rows in (extra, missing)
    )
    assert len(extra) == len(
        missing
    ), f"{len(actual)} rows for {len(expected)}: {extra[:3]} for {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
