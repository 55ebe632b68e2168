"""Removing the passages that an earlier document already has, found exactly through an index of suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    percentile_approx,
    struct,
    when,
)

from cohort_courier.llm.kernels import (
    make_arrow_udf,
    run_start_mask,
    iter_complete_groups,
    sanitised_text,
)
from cohort_courier.llm.suffix_arrays import merge_spans
from cohort_courier.llm.suffix_index import SHARD_BYTES, SuffixIndex, plan_layout
from cohort_courier.operators.id_sets import IdSet
from cohort_courier.operators.lookup import Lookup
from cohort_courier.session import map_batches
from cohort_courier.sources.workspace import intermediate_path, store, temporary_tables


def find_repeats(
    docs: DataFrame, window: int = 50, batches: int = 8, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each `doc_id` that has repeated text with its `spans`: sorted, maximal (start, stop) byte ranges.

    A byte is repeated if it falls within `window` bytes of UTF-8 that also occur in a document with a smaller id.
    Windows never cross documents and are matched against the original input. The corpus is indexed in `batches`
    batches by ascending id. More batches reduce shuffle size and increase level reads, without changing the result.

    Null text is treated as empty, and long texts are never truncated. Repeats within one document are not reported.
    Rows with the same id count as one document and get the same spans; rows with a null id are excluded from
    matching. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    path = intermediate_path(spark, "repeats")
    with temporary_tables(spark):
        *earlier_batches, last_batch = split_by_id_range(docs, batches)
        with SuffixIndex(spark, plan_layout(docs, window, shard_bytes)) as index:
            span_dfs = [
                *map(index.add, earlier_batches),
                index.add(last_batch, remember=False),
            ]
        return store(maximal_runs(span_dfs), path)


def cut_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `spans` from `find_repeats` (possibly empty) and remaining `kept` bytes.

    A span can split a multi-byte character, so `kept` may not be valid UTF-8.
    """
    joined_df = _with_spans(
        docs.select("doc_id", sanitised_text().cast("binary").alias("content")), repeats
    )
    return joined_df.select(
        "doc_id",
        octet_length("content").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_remove_spans(b"".join, pa.binary()), "content").alias("kept"),
    )


def deduplicate_passages(
    docs: DataFrame, window: int = 50, batches: int = 8
) -> DataFrame:
    """Find repeated passages in `docs` with `find_repeats` and remove them with `remove_repeated_spans`."""
    return remove_repeated_spans(docs, find_repeats(docs, window, batches))


def remove_repeated_spans(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans in `repeats` from `text`, preserving all rows and columns.

    A partially removed character is dropped entirely. Fully repeated text becomes empty; null stays null.
    """
    joined_df = _with_spans(
        docs.select("doc_id", struct("*").alias("document")), repeats
    )
    joined_df = joined_df.withColumn("text", col("document.text")).withColumn(
        "content", sanitised_text().cast("binary")
    )
    deduped_text = _remove_spans(
        lambda parts: "".join(part.decode(errors="ignore") for part in parts),
        pa.string(),
    )
    return joined_df.select(
        col("document").withField("text", coalesce(deduped_text, "text")).alias("row")
    ).select("row.*")


def split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split `docs` into id ranges with similar row counts. If files are sorted by id, a batch reads only its own files."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = sorted(
        set(docs.agg(percentile_approx("doc_id", [*quantiles, 1.0])).first()[0] or [])
    )[:-1]
    predicates = [
        lit(True),
        *(col("doc_id") > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        docs.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(predicates)
    ]


def maximal_runs(span_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge each document's overlapping or adjacent spans. The span count is bounded by the document's length."""
    partitioned_df = (
        reduce(DataFrame.union, span_dfs)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return map_batches(
        partitioned_df,
        _merge_spans_per_document,
        "doc_id long, spans array<struct<start: int, stop: int>>",
    )


def _with_spans(df: DataFrame, repeats: DataFrame) -> DataFrame:
    """Left join `spans` onto `df`. If only the ids are small enough to broadcast, unmatched rows skip the shuffle."""
    span_lookup = Lookup(repeats, "doc_id")
    if (
        span_lookup.fits_broadcast
        or not (affected_ids := IdSet.of(repeats, "doc_id")).fits_broadcast
    ):
        return span_lookup.attach(df)
    return span_lookup.attach(affected_ids.matching(df)).unionByName(
        affected_ids.missing(df), allowMissingColumns=True
    )


def _merge_spans_per_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for columns in iter_complete_groups(batches):
        doc_ids, *bounds = merge_spans(*columns).flatten()
        doc_starts = np.flatnonzero(run_start_mask(doc_ids.to_numpy()))
        flat_spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        spans = pa.ListArray.from_arrays(
            np.append(doc_starts, len(flat_spans)), flat_spans
        )
        yield pa.record_batch({"doc_id": doc_ids.take(doc_starts), "spans": spans})


def _remove_spans(
    join_parts: Callable[[Iterator[bytes]], bytes | str], return_type: pa.DataType
) -> Column:
    """Concatenate the parts of `content` outside its `spans`. Texts without spans give null and are not sent to Python."""

    def iter_remaining_parts(content: bytes, spans: list[dict]) -> Iterator[bytes]:
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["stop"])),
            len(content),
        ]
        return (content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))

    def remove_batch_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                join_parts(iter_remaining_parts(content, spans)) if spans else None
                for content, spans in rows
            ],
            return_type,
        )

    return make_arrow_udf(remove_batch_spans, str(return_type))(
        when(col("spans").isNotNull(), col("content")), "spans"
    )
