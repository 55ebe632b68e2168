"""Helpers for running NumPy and Arrow kernels over text in Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from cohort_courier.session import register_pickle_by_value, session_setting

SLICE_BYTES = 4 << 20


def sanitised_text() -> Column:
    """Return `text` as all operators read it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies `kernel` to Arrow batches of its arguments."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    register_pickle_by_value()
    return arrow_udf(apply_to_batch, return_type)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to each complete text. Every task gets its own copy of the kernel, which may be stateful."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield kernel(texts[row_slice])

    register_pickle_by_value()
    return arrow_udf(apply_to_slices, return_type)(sanitised_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column. Spark evaluates the struct only once."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def map_groups(
    groups: GroupedData, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `kernel` to each group with `applyInArrow`. The caller must bound the group size."""
    register_pickle_by_value()
    return groups.applyInArrow(lambda group: kernel(group), schema)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of queries created in this context as soon as they finish. Intended for loops."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to `SLICE_BYTES` for queries run in this context.

    By default a batch holds 10,000 texts and is copied several times, both in JVM off-heap memory and in Python.
    """
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of complete texts, each exceeding `slice_bytes` by less than one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk integer columns so that no key spans two chunks. Input must be sorted by its key, the first column."""
    pending = None
    for batch in filter(len, batches):
        batch_columns = np.array(
            [column.to_numpy() for column in batch.columns], np.int64
        )
        columns = (
            batch_columns if pending is None else np.hstack([pending, batch_columns])
        )
        complete, pending = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete
    if pending is not None:
        yield pending


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the len(values) + 1 offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. This is the inverse of `to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
