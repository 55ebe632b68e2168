"""Run the custom SQL statements defined in a site's settings."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohort_courier.session import session_setting

# Temp views and the time zone are session-scoped, so statements are planned one at a time.
_TEMP_VIEW_LOCK = threading.Lock()


def run_statement(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement in the UTC time zone with `tables` registered as temp views.

    Parameters are bound to `:name` markers as values, never interpolated; use `IDENTIFIER(:name)`
    for a table or column name. Untyped NULL columns are cast to string. The session's temp views and
    time zone are restored before returning.
    """
    with _TEMP_VIEW_LOCK, session_setting(
        spark, "spark.sql.session.timeZone", "UTC"
    ), ExitStack() as views:
        for name, df in tables.items():
            views.enter_context(_temp_view(spark, name, df))
        result = spark.sql(sql, args=dict(parameters or {}))
    null_casts = {
        name: lit(None).cast("string")
        for name, dtype in result.dtypes
        if dtype == "void"
    }
    return result.withColumns(null_casts) if null_casts else result


@contextmanager
def _temp_view(spark: SparkSession, name: str, rows: DataFrame) -> Iterator[None]:
    previous_view = None
    try:
        rows.createTempView(name)
    except AnalysisException as error:
        if error.getCondition() != "TEMP_TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        previous_view = spark.table(name)
        rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if previous_view is not None:
            previous_view.createTempView(name)
