"""Test helpers for comparing results and reading output files without Spark."""

from __future__ import annotations

import csv
import inspect
import io
import math
import re
from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(warehouse: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse's Parquet tables."""
    with duckdb.connect() as conn:
        for path in Path(warehouse).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return rows as a multiset, converting timestamps to naive UTC and rounding floats to 11 significant digits."""

    def normalise(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(
            *(
                [normalise(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        to_multiset(df).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_agrees_with_sql(job: Callable, result_df: DataFrame, warehouse: str) -> None:
    """Assert that column names, types and rows match the reference SQL stored next to the job's module.

    Also reject plan operators that scale poorly: Cartesian products, nested loop joins and non-Arrow Python UDFs.
    """
    sql = (Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )
    expected = query_duckdb(warehouse, sql)
    actual = result_df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert to_multiset(actual) == to_multiset(expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def read_file_bytes(path: Path) -> bytes:
    """Read an output file, concatenating any part files in order as a downstream consumer would."""
    part_files = (
        sorted(part for part in path.rglob("[!._]*") if part.is_file())
        if path.is_dir()
        else [path]
    )
    return b"".join(part.read_bytes() for part in part_files)


def read_file_records(path: Path) -> list[dict[str, str]]:
    """Parse a pipe-delimited output file with backslash-escaped quotes using Python's csv module."""
    buffer = io.StringIO(read_file_bytes(path).decode(), newline="")
    return list(
        csv.DictReader(
            buffer, delimiter="|", escapechar="\\", doublequote=False, strict=True
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle exchange in the initial physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        stack += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
    return schemas
