"""Test helpers for building small source datasets and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caremart.sources.layouts import AMENDMENTS, TABLES
from caremart.specs import build_spec_sql

type Rows = Iterable[Mapping[str, object]]

_SOURCE_SCHEMAS = TABLES | AMENDMENTS
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}
_DEFAULT_VALUES = {
    "string": "x",
    "timestamp_ntz": datetime(2005, 1, 1),
    "date": date(2005, 1, 1),
}
_SQL_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "bigint[]": "array<bigint>",
    "timestamp": "timestamp_ntz",
}

# Surrogate keys and log timestamps, whose values a SQL spec cannot predict.
GENERATED_COLUMNS = {"admission_sk", "lab_event_sk", "log_id", "logged_at"}


def at(text: str) -> datetime:
    """Parse a timestamp such as '03-01 14:00'; the year defaults to 2005."""
    return datetime.fromisoformat(text if text[:4].isdigit() else f"2005-{text}")


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id bigint, name string'."""
    columns = dict(field.split() for field in schema.split(","))
    records = (dict(zip(columns, row, strict=True)) for row in rows)
    return spark.createDataFrame(_to_arrow_table(columns, records), schema)


def source(spark: SparkSession, table: str, *rows: Mapping[str, object]) -> DataFrame:
    """Create a source DataFrame, filling in sequential IDs and defaults for required fields."""
    return spark.createDataFrame(
        _build_source_table(table, rows), _SOURCE_SCHEMAS[table].schema
    )


def write_sources(source_dir: Path, **tables: Rows) -> str:
    """Append one file of partial rows to each given table; other missing tables are created empty."""
    for name in _SOURCE_SCHEMAS:
        path = source_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            # Write, then rename, so a running stream never sees a partial file.
            temp_path = path / "_draft"
            pq.write_table(_build_source_table(name, tables.get(name, ())), temp_path)
            temp_path.rename(path / f"{uuid4()}.parquet")
    return str(source_dir)


def build_csv_lines(
    file_name: str, extract_date: date, *lines: str, first_id: int = 1
) -> list[dict]:
    """Build the `csv_lines` rows for one file with a header and the given lines."""
    return [
        {
            "line_id": first_id + index,
            "file_id": first_id,
            "file_name": file_name,
            "extract_date": extract_date,
            "line_no": index + 1,
            "line": line,
        }
        for index, line in enumerate(("header", *lines))
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(_arrow_to_tuples(table), key=_nulls_first_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        collect_sorted_rows(df.selectExpr("spark_partition_id()"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def fetch_duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `source_dir` and return all rows."""
    return _query_duckdb(sql, source_dir).fetchall()


def assert_matches_spec(df: DataFrame, spec_name: str, source_dir: str) -> None:
    assert_matches_sql(df, build_spec_sql(spec_name), source_dir)


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, order, types and rows match DuckDB, and generated IDs are unique."""
    expected = _query_duckdb(sql, source_dir)
    dtypes = (str(dtype).lower().replace(" ", "") for dtype in expected.types)
    expected_schema = [
        (name, _SQL_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    generated_cols = GENERATED_COLUMNS.intersection(df.columns).difference(
        expected.columns
    )
    actual_schema = [
        (name, dtype) for name, dtype in df.dtypes if name not in generated_cols
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual = df.toArrow()
    assert_same_rows(
        _arrow_to_tuples(actual.drop_columns(list(generated_cols))), expected.fetchall()
    )
    for name in generated_cols - {"logged_at"}:
        assert len(actual[name].drop_null().unique()) == len(
            actual
        ), f"{name} is not unique"


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_doubles_last_key)
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_doubles_last_key
    )
    assert len(actual) == len(expected), f"extra {extra[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _to_hashable(row: tuple) -> tuple:
    return tuple([tuple(value) if type(value) is list else value for value in row])


def _query_duckdb(sql: str, source_dir: str):
    conn = duckdb.connect(config={"threads": 2})
    for path in Path(source_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn.sql(sql)


def _build_source_table(table: str, rows: Rows) -> pa.Table:
    layout = _SOURCE_SCHEMAS[table]
    defaults = {
        field.name: _DEFAULT_VALUES.get(field.type, 1)
        for field in layout.fields
        if field.required
    }
    id_col = layout.fields[0].name
    return _to_arrow_table(
        layout.columns,
        ({**defaults, id_col: n, **row} for n, row in enumerate(rows, 1)),
    )


def _to_arrow_table(columns: Mapping[str, str], rows: Rows) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _nulls_first_key(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _doubles_last_key(row: tuple) -> list[tuple]:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return _nulls_first_key([*non_float_values, *row])
