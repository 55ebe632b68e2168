"""A growing index of all text seen so far: a logarithmic family of suffix arrays (Bentley and Saxe, 1980).

Each new batch gets a suffix array, which is merge-scanned against the existing levels for repeated windows. Two
levels that hold equally many batches then merge, like the digits of a binary counter. After n batches there are at
most log2(n) + 1 levels, and no entry has been written more often than that.

Every level is divided into the same shards by the hash of its suffixes' keys, and stored as a bucketed Parquet table
with a row per shard. So a batch is shuffled once and the levels never are.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, octet_length

from cohort_courier.llm.kernels import (
    cut,
    eager_shuffle_cleanup,
    to_bytes_and_offsets,
    map_groups,
    run_start_mask,
    iter_slices,
    small_arrow_batches,
    sanitised_text,
)
from cohort_courier.llm.suffix_arrays import (
    PADDING_BYTE,
    MergeScan,
    SuffixSampling,
    Suffixes,
    factorise_rows,
    hash_rows,
    merge_spans,
    min_per_group,
)
from cohort_courier.session import map_batches, get_shuffle_partitions
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import materialise, shared_folder

SHARD_BYTES = 2 << 20

_TEXTS_SCHEMA = "doc_id long, text binary"
_SPANS_SCHEMA = "spans array<struct<doc_id: long, start: int, stop: int>>"
_SHARD_PAYLOAD_SCHEMA = f"shard int, entries binary, doc_ids binary, counts binary, places binary, {_SPANS_SCHEMA}"
_LEVEL_SCHEMA = f"shard int, entries binary, {_SPANS_SCHEMA}"
# Rows are megabytes in size, so Parquet must check page and row group sizes after every row.
_LEVEL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 2,
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
# Spans are a small fraction of a level, so one file per bucket would produce many small files.
_BUCKETS_PER_SPAN_FILE = 8
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1 << 16


@dataclass(frozen=True)
class IndexLayout:
    """The partitioning scheme of an index. It affects where entries are stored, but not which repeats are found.

    A passage that appears in many documents with different contexts would skew its key's shard. Entries with such
    hot keys (`crowded_keys`) are split into windows, and each window is routed by the hash of all its bytes.
    """

    sampling: SuffixSampling
    shards: int
    buckets: int
    crowded_keys: tuple[int, ...] = ()


def plan_layout(
    docs: DataFrame, window: int, shard_bytes: int = SHARD_BYTES
) -> IndexLayout:
    """Plan a layout for a corpus like `docs`, with one shard per `shard_bytes` of text."""
    sampling = SuffixSampling(window)
    total_bytes = text_bytes(docs)
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    num_buckets = min(num_shards, get_shuffle_partitions(docs.sparkSession))
    return IndexLayout(
        sampling,
        num_shards,
        num_buckets,
        crowded_keys(docs, sampling, total_bytes, shard_bytes),
    )


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def crowded_keys(
    docs: DataFrame, sampling: SuffixSampling, total_bytes: int, shard_bytes: int
) -> tuple[int, ...]:
    """Estimate the hot keys from a sample: those whose distinct entries alone would exceed `shard_bytes`."""
    fraction = min(1.0, max(_SAMPLE_FRACTION, SHARD_BYTES / max(total_bytes, 1)))
    sample_df = map_batches(
        _select_binary_texts(docs.sample(fraction, seed=0)),
        partial(_hash_suffixes, sampling),
        "key long, entry long",
    )
    hot_keys_df = (
        sample_df.distinct()
        .groupBy("key")
        .count()
        .filter(col("count") * sampling.width > shard_bytes * fraction)
    )
    return tuple(
        row.key for row in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    )


class IndexLevel(NamedTuple):
    """A suffix array covering `batches` batches. `cleanup` drops the table and deletes the folder if it is temporary."""

    batches: int
    table: str
    folder: str
    cleanup: ExitStack


class SuffixIndex:
    """A suffix index scoped to a `with` block. Its `levels`, oldest first, are stored and survive executor loss."""

    def __init__(self, spark: SparkSession, layout: IndexLayout) -> None:
        self._spark, self.layout = spark, layout
        self.levels: list[IndexLevel] = []
        self._cleanup = ExitStack()

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self.levels]

    def add(self, batch: DataFrame, remember: bool = True) -> DataFrame:
        """Index a batch of documents and return their repeated byte spans as (doc_id, start, stop).

        A window is repeated if it occurs in an earlier batch, or in a document of this batch with a smaller id. Spans
        may overlap. If `remember` is false, the batch is only matched and the index is left unchanged.
        """
        return self._add(_select_binary_texts(batch), remember)

    def add_all(self, batches: Sequence[DataFrame], keep_in: str) -> list[DataFrame]:
        """Index each batch as `add` does, persisting the levels that remain after the last batch in `keep_in`."""
        span_dfs, num_indexed = [], sum(self.level_sizes)
        for batch_no, batch in enumerate(batches, start=num_indexed + 1):
            # The new level's size is the lowest set bit of the batch number, and it is merged that many batches later.
            is_final_level = batch_no + (batch_no & -batch_no) > num_indexed + len(
                batches
            )
            span_dfs.append(
                self._add(
                    _select_binary_texts(batch),
                    keep_in=keep_in if is_final_level else None,
                )
            )
        return span_dfs

    def adopt(self, batches: int, folder: str) -> None:
        """Register a level persisted by an earlier index with the same layout. Its folder is treated as read-only."""
        self.levels.append(
            self._named_level(batches, folder, self._cleanup.enter_context(ExitStack()))
        )

    def scatter(self, keys: Iterable[int]) -> None:
        """Mark `keys` as hot keys and reindex their existing entries as individual windows."""
        new_keys = sorted(set(keys) - set(self.layout.crowded_keys))
        self.layout = replace(
            self.layout, crowded_keys=(*self.layout.crowded_keys, *new_keys)
        )
        if new_keys and self.levels:
            levels_df = reduce(
                DataFrame.union,
                (self._spark.table(level.table) for level in self.levels),
            )
            hot_shards_df = levels_df.filter(
                col("shard").isin({key % self.layout.shards for key in new_keys})
            ).select("entries")
            self._add(
                map_batches(
                    hot_shards_df,
                    partial(_reconstruct_entry_texts, self.layout.sampling, new_keys),
                    _TEXTS_SCHEMA,
                )
            )

    def _add(
        self, texts_df: DataFrame, remember: bool = True, keep_in: str | None = None
    ) -> DataFrame:
        retained_levels = list(self.levels)
        num_batches = 1
        while (
            remember and retained_levels and retained_levels[-1].batches == num_batches
        ):
            num_batches += retained_levels.pop().batches
        levels_to_merge = self.levels[len(retained_levels) :]

        new_level = self._new_level(num_batches, keep_in)
        scan = partial(
            _scan_shard,
            self.layout.sampling,
            len(self.levels),
            len(levels_to_merge) if remember else None,
        )
        with eager_shuffle_cleanup(self._spark), small_arrow_batches(self._spark):
            map_groups(
                self._with_levels(texts_df).groupBy("shard"), scan, _LEVEL_SCHEMA
            ).write.insertInto(new_level.table)
        exploded_df = self._spark.table(new_level.table).select(inline("spans"))
        spans_df = materialise(
            exploded_df.coalesce(
                math.ceil(self.layout.buckets / _BUCKETS_PER_SPAN_FILE)
            ),
            "spans",
        )

        for level in levels_to_merge if remember else [new_level]:
            level.cleanup.close()
        if remember:
            self.levels = [*retained_levels, new_level]
        return spans_df

    def _with_levels(self, texts_df: DataFrame) -> DataFrame:
        """Union a batch's shard payloads with the existing levels, co-partitioned by shard."""
        payloads_df = map_batches(
            texts_df, partial(_build_shard_payloads, self.layout), _SHARD_PAYLOAD_SCHEMA
        )
        dfs = [
            payloads_df.repartition(self.layout.buckets, "shard").withColumn(
                "level_no", lit(-1)
            )
        ]
        for level_no, level in enumerate(self.levels):
            dfs.append(
                self._spark.table(level.table).select(
                    "shard", "entries", lit(level_no).alias("level_no")
                )
            )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _new_level(self, batches: int, keep_in: str | None) -> IndexLevel:
        cleanup = self._cleanup.enter_context(ExitStack())
        folder = Storage(self._spark).scratch_folder(
            keep_in or shared_folder(self._spark), keep=bool(keep_in)
        )
        return self._named_level(batches, cleanup.enter_context(folder), cleanup)

    def _named_level(self, batches: int, folder: str, cleanup: ExitStack) -> IndexLevel:
        """Register the folder as an external table while in use, since Spark stores bucketing only in the catalog."""
        level = IndexLevel(
            batches,
            f"suffix_level_{uuid.uuid4().hex}",
            Storage(self._spark).qualified(folder),
            cleanup,
        )
        location = level.folder.replace("\\", "\\\\").replace("'", "\\'")
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in _LEVEL_WRITE_OPTIONS.items()
        )
        self._spark.sql(
            f"CREATE TABLE {level.table} ({_LEVEL_SCHEMA}) USING parquet OPTIONS ({options})"
            f" CLUSTERED BY (shard) INTO {self.layout.buckets} BUCKETS LOCATION '{location}'"
        )
        cleanup.callback(self._spark.sql, f"DROP TABLE {level.table}")
        return level


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), sanitised_text().cast("binary").alias("text")
    ).dropna()


def _iter_suffixes(
    sampling: SuffixSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[Suffixes]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            yield from sampling.suffixes(
                batch["doc_id"][chunk].to_numpy(), batch["text"][chunk].to_pylist()
            )


def _hash_suffixes(
    sampling: SuffixSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries, _, _ in _iter_suffixes(sampling, batches):
        yield pa.record_batch(
            {"key": hash_rows(entries[:, : sampling.key]), "entry": hash_rows(entries)}
        )


def _reconstruct_entry_texts(
    sampling: SuffixSampling, keys: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each stored entry matching `keys` into a short text containing only that entry's windows."""
    for batch in batches:
        entries = to_bytes_and_offsets(batch["entries"])[0].reshape(-1, sampling.width)
        matched_entries = entries[np.isin(hash_rows(entries[:, : sampling.key]), keys)]
        texts = [
            row.tobytes().strip(bytes([PADDING_BYTE]))
            for row in sampling.in_text_order(matched_entries)
        ]
        if texts:
            yield pa.record_batch(
                {"doc_id": np.zeros(len(texts), np.int64), "text": texts}
            )


def _build_shard_payloads(
    layout: IndexLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the entries of each chunk of documents into one row per target shard."""
    for suffixes in _iter_suffixes(layout.sampling, batches):
        keys = hash_rows(suffixes.entries[:, : layout.sampling.key])
        is_hot = np.isin(keys, layout.crowded_keys)
        if is_hot.any():
            for windows in layout.sampling.one_per_window(
                Suffixes(*(column[is_hot] for column in suffixes))
            ):
                yield from _pack_entries(layout, windows, hash_rows(windows.entries))
            suffixes, keys = (
                Suffixes(*(column[~is_hot] for column in suffixes)),
                keys[~is_hot],
            )
        yield from _pack_entries(layout, suffixes, keys)


def _pack_entries(
    layout: IndexLayout, suffixes: Suffixes, hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Deduplicate entries before the shuffle, packing each once with its offsets in the first document containing it.

    Occurrences in later documents are already known to be repeats. Only their spans are sent, attached to one of the
    payloads, so that duplicate texts do not skew any shard.
    """
    entries, doc_ids, offsets = suffixes
    if not len(entries):
        return
    group_ids = factorise_rows(entries)
    is_duplicate = doc_ids > min_per_group(group_ids, doc_ids)
    starts, stops = layout.sampling.covered(
        layout.sampling.whole_windows(entries[is_duplicate])
    )
    spans = merge_spans(
        doc_ids[is_duplicate],
        offsets[is_duplicate] + starts,
        offsets[is_duplicate] + stops,
    )

    shards = hashes % layout.shards
    retained_indices = np.flatnonzero(~is_duplicate)
    retained_indices = retained_indices[
        (shards[retained_indices] << 32 | group_ids[retained_indices]).argsort()
    ]
    offset_bounds = np.append(
        np.flatnonzero(run_start_mask(group_ids[retained_indices])),
        len(retained_indices),
    )
    distinct_indices = retained_indices[offset_bounds[:-1]]
    shard_bounds = np.append(
        np.flatnonzero(run_start_mask(shards[distinct_indices])), len(distinct_indices)
    )
    span_row_index = (int(doc_ids[0]) + int(hashes[0])) % (len(shard_bounds) - 1)
    columns = {
        "shard": shards[distinct_indices[shard_bounds[:-1]]].astype(np.int32),
        "entries": _encode_blobs(entries[distinct_indices], shard_bounds),
        "doc_ids": _encode_blobs(doc_ids[distinct_indices], shard_bounds),
        "counts": _encode_blobs(np.diff(offset_bounds).astype(np.int32), shard_bounds),
        "places": _encode_blobs(
            offsets[retained_indices].astype(np.int32), offset_bounds[shard_bounds]
        ),
        "spans": pa.ListArray.from_arrays(
            (np.arange(len(shard_bounds)) > span_row_index) * len(spans), spans
        ),
    }
    yield pa.record_batch(columns)


def _scan_shard(
    sampling: SuffixSampling, level_count: int, merging: int | None, rows: pa.Table
) -> pa.Table:
    """Find a shard's repeated spans and, unless `merging` is None, merge the batch with the last `merging` levels."""
    level_numbers = rows["level_no"].to_numpy()
    payloads = rows.filter(level_numbers < 0)
    *levels, entries = (
        _decode_blobs(
            rows["entries"].filter(level_numbers == level_no), np.uint8
        ).reshape(-1, sampling.width)
        for level_no in [*range(level_count), -1]
    )
    doc_ids = _decode_blobs(payloads["doc_ids"], np.int64)
    offsets = _decode_blobs(payloads["places"], np.int32)
    scan = MergeScan(sampling, levels, entries)
    starts, stops = scan.repeats(doc_ids)

    entry_indices = np.arange(len(doc_ids)).repeat(
        _decode_blobs(payloads["counts"], np.int32)
    )
    is_repeated = (stops > starts)[entry_indices]
    entry_indices = entry_indices[is_repeated]
    offsets = offsets[is_repeated]
    matched_spans = merge_spans(
        doc_ids[entry_indices],
        offsets + starts[entry_indices],
        offsets + stops[entry_indices],
    )
    spans = pa.concat_arrays(
        [
            matched_spans,
            payloads["spans"].combine_chunks().flatten().cast(matched_spans.type),
        ]
    )
    level_bytes = b"" if merging is None else scan.merged_with_last(merging).tobytes()
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "entries": [level_bytes],
            "spans": pa.ListArray.from_arrays([0, len(spans)], spans),
        }
    )


def _encode_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return cut(
        values.view(np.uint8).ravel(), bounds * (values.nbytes // len(values))
    ).cast(pa.binary())


def _decode_blobs(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    return to_bytes_and_offsets(blobs.combine_chunks())[0].view(kind)
