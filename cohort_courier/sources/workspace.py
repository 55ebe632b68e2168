"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohort_courier.errors import SettingsError
from cohort_courier.sources.storage import Storage

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The library's part of `spark.checkpoint.dir`. Only a local session can do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohort-courier-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cohort_courier"


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession, label: str) -> str:
    """Return a unique table path that is cleaned up when the enclosing `temporary_tables` block, if any, exits."""
    return (
        f"{_temporary_folder.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def scratch_folder(
    spark: SparkSession, parent: str | None = None
) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder, created in the shared folder by default."""
    return Storage(spark).scratch_folder(parent or shared_folder(spark))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within this block on exit.

    Tables created outside such a block are kept, because a lazily evaluated report may still read them.
    """
    with scratch_folder(spark) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows`, and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if Storage(spark).exists(path)
        else create_small_df(spark, [], schema)
    )


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to an intermediate table so that they can be reused without recomputation."""
    return store(rows, intermediate_path(rows.sparkSession, label))


class WriteCounter:
    """Counts rows as they are written, avoiding an extra pass over the data.

    If the SQL expression `sum_expr` is given, it is summed instead; a boolean expression counts matching rows.
    Write `rows` without another shuffle: a retried task is only guaranteed to count once in a job's final stage.
    """

    def __init__(self, rows: DataFrame, sum_expr: str = "1") -> None:
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, expr(f"sum(CAST({sum_expr} AS bigint)) AS total")
        )

    @property
    def total(self) -> int:
        """The observed total, available once an action on `rows` has completed."""
        return self._observation.get["total"] or 0


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of table, column or file metadata, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
