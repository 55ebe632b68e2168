"""A persistent suffix index for corpora that arrive incrementally, such as monthly crawls.

Each increment is matched against the stored levels and then added to them, so earlier documents are never reread.
The folder is append-only: an increment writes its levels and repeats to new paths, then commits a numbered state file
listing the active ones. A run that fails before the commit leaves the state unchanged and is safe to retry.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from cohort_courier.errors import SettingsError
from cohort_courier.llm.suffix_arrays import SuffixSampling
from cohort_courier.llm.suffix_dedup import split_by_id_range, maximal_runs
from cohort_courier.llm.suffix_index import (
    SHARD_BYTES,
    IndexLayout,
    SuffixIndex,
    crowded_keys,
    text_bytes,
)
from cohort_courier.session import get_shuffle_partitions
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import temporary_tables


@dataclass(frozen=True)
class _ArchiveState:
    """The archive's manifest. Paths are relative to the archive root so that it can be relocated."""

    window: int
    shard_bytes: int
    shards: int
    buckets: int
    text_bytes: int = 0
    crowded_keys: list[int] = field(default_factory=list)
    levels: list[tuple[int, str]] = field(default_factory=list)
    repeats: dict[str, str] = field(default_factory=dict)


class SuffixArchive:
    """A handle to an archive initialised by `create`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder.rstrip("/")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        capacity_bytes: int,
        window: int = 50,
        shard_bytes: int = SHARD_BYTES,
    ) -> SuffixArchive:
        """Create an empty archive sized for `capacity_bytes` of text, with at most one bucket per shuffle partition."""
        archive = cls(spark, folder)
        num_shards = max(1, math.ceil(capacity_bytes / shard_bytes))
        num_buckets = min(num_shards, get_shuffle_partitions(spark))
        archive._record(
            _ArchiveState(
                SuffixSampling(window).window, shard_bytes, num_shards, num_buckets
            )
        )
        return archive

    def add(self, name: str, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Index an increment and return its repeated `spans`. See `find_repeats` for the output and edge cases.

        Documents from earlier increments take precedence regardless of id. The call is idempotent: a known `name`
        returns its stored result, since the increment would otherwise match itself. An increment that would exceed
        the capacity is rejected, so that every shard fits in a task's memory.
        """
        state = self._state()
        if name not in state.repeats:
            with temporary_tables(self._spark):
                state = self._with_increment(
                    state, name, docs.select("doc_id", "text"), batches
                )
            self._record(state)
        return self._spark.read.parquet(f"{self._folder}/{state.repeats[name]}")

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by level merges or failed runs. The caller may delete them."""
        state = self._state()
        referenced = {*state.repeats.values(), *(folder for _, folder in state.levels)}
        orphaned = (
            name
            for name in self._storage.names(self._folder, "{scratch,repeats}-*")
            if name not in referenced
        )
        return [f"{self._folder}/{name}" for name in orphaned]

    def _with_increment(
        self, state: _ArchiveState, name: str, docs: DataFrame, batches: int
    ) -> _ArchiveState:
        added_bytes = text_bytes(docs)
        capacity_bytes = state.shards * state.shard_bytes
        if state.text_bytes + added_bytes > capacity_bytes:
            raise SettingsError(
                f"{self._folder} was made for {capacity_bytes} bytes of text, and {name} would exceed that"
            )
        layout = IndexLayout(
            SuffixSampling(state.window),
            state.shards,
            state.buckets,
            tuple(state.crowded_keys),
        )
        repeats_folder = f"repeats-{uuid.uuid4().hex}"
        with SuffixIndex(self._spark, layout) as index:
            for level_size, folder in state.levels:
                index.adopt(level_size, f"{self._folder}/{folder}")
            index.scatter(
                crowded_keys(docs, layout.sampling, added_bytes, state.shard_bytes)
            )
            span_dfs = index.add_all(
                split_by_id_range(docs, batches), keep_in=self._folder
            )
            maximal_runs(span_dfs).write.parquet(f"{self._folder}/{repeats_folder}")
            return replace(
                state,
                text_bytes=state.text_bytes + added_bytes,
                crowded_keys=list(index.layout.crowded_keys),
                levels=[
                    (level.batches, level.folder.rpartition("/")[2])
                    for level in index.levels
                ],
                repeats=state.repeats | {name: repeats_folder},
            )

    def _state(self) -> _ArchiveState:
        state_files = self._storage.names(self._folder, "state-*.json")
        if not state_files:
            raise SettingsError(f"{self._folder} holds no suffix archive")
        return _ArchiveState(
            **json.loads(self._storage.read_text(f"{self._folder}/{state_files[-1]}"))
        )

    def _record(self, state: _ArchiveState) -> None:
        path = f"{self._folder}/state-{len(state.repeats):09d}.json"
        if self._storage.exists(path):
            raise SettingsError(f"another run has written {path} already")
        self._storage.write_text(path, json.dumps(asdict(state)))
