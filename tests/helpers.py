"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadswing.plans.plain_sql import load_sql
from loadswing.sources.tables import READING_SCHEMA

START = datetime(2025, 3, 3)


def minute(offset: float) -> datetime:
    return START + timedelta(minutes=offset)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_readings(
    spark: SparkSession, loads: Mapping[str | None, Sequence]
) -> DataFrame:
    """Create readings for run 1 of each unit, with the given loads at one-minute intervals."""
    rows = [
        (minute(n), unit, 1, load)
        for unit in loads
        for n, load in enumerate(loads[unit])
    ]
    return make_df(spark, [(n, *row) for n, row in enumerate(rows)], READING_SCHEMA)


def group_by_run(
    rows: Iterable[Row], order_by: str = "local_time"
) -> dict[tuple[str, int], list[Row]]:
    runs = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        runs[row.unit, row.run_number].append(row)
    return runs


def run_reference_sql(
    query_name: str, data_dir: str | Path, predicate: str = "true"
) -> list[Row]:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        result = conn.sql(load_sql(query_name)).filter(predicate)
        return [Row(*result.columns)(*values) for values in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in value and type, ignoring row order. Floats may differ by 1e-9."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)
    if actual and isinstance(actual[0], Row) and isinstance(expected[0], Row):
        assert list(actual[0].asDict()) == list(expected[0].asDict())


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
