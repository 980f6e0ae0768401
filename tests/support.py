"""Helpers for building input tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from morrowatt.sources.inputs import SCHEMAS

HOUR = timedelta(hours=1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema_ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order or mappings; missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows), schema_ddl)


def append_input_file(
    input_dir: Path | str, table_name: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(SCHEMAS[table_name], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_inputs(input_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables, creating empty ones for any not provided."""
    for name in SCHEMAS:
        append_input_file(input_dir, name, tables.get(name, []))
    return str(input_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def to_pandas(df: DataFrame, *sort_keys: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_keys), ignore_index=True) if sort_keys else pdf


def collect_column(df: DataFrame, column: str, *sort_keys: str) -> list:
    """Collect a column as Python values, sorted by `sort_keys` (default: `ts`)."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in sort_keys or ["ts"]])[column]
        .to_pylist()
    )


def list_data_files(directory: str, pattern: str = "*") -> set[Path]:
    """List data files under a directory. Spark never reuses a name, so rewrites are detectable."""
    return set(Path(directory).glob(f"{pattern}/**/part-*")) - set(
        Path(directory).glob("_*/**/*")
    )


def list_parquet_files(directory: str) -> set[Path]:
    """List all Parquet part files under a directory, including change and staging files."""
    return set(Path(directory).rglob("part-*.parquet"))


def count_stored_rows(directory: str, besides: Iterable[Path] = ()) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(directory) - set(besides)
    )


def assert_matches_sql(
    df: DataFrame, sql: str, input_dir: str, may_be_empty: bool = False
) -> None:
    expected = connect_duckdb(input_dir).sql(sql).to_arrow_table()
    assert (
        may_be_empty or expected.num_rows
    ), "the tables do not exercise this statement"
    assert_same_rows(df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} vs {expected.schema}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual_col[mismatches[0]]} instead of {expected_col[mismatches[0]]}"
            f" in {actual.slice(mismatches[0], 1).to_pylist()}"
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    order_by = ", ".join(f'"{field.name}"' for field in fields_floats_last)
    return connection.from_arrow(table).order(order_by).to_arrow_table()
