"""A partitioned Parquet table that is updated incrementally between submissions by rewriting selected partitions.

Spark's partition overwrite deletes a partition before moving its replacement in, so a run interrupted
between the two steps loses rows. Instead, each bucket is double-buffered in two folders, `side=0` and
`side=1`: one is active and the other is empty. An update writes to the inactive sides and commits by
updating `_state.json`. Rewritten buckets then have their old side cleared, and append-only buckets have
their new files moved to the active side.
"""

from __future__ import annotations

import json
import logging
import math
import secrets
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx
from pyspark.sql.types import IntegerType, StructField, StructType

from cohort_courier.errors import CourierError, SchemaError
from cohort_courier.functions.text import quoted
from cohort_courier.session import run_in_parallel
from cohort_courier.settings import Buckets
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import create_small_df, store

log = logging.getLogger(__name__)

_STATE = "_state.json"
_PARTITION_COLUMNS = ("bucket", "side")
_MAX_PUSHDOWN_RANGES = 64
_SPARE_FILES_PER_BUCKET = 100
_SMALL_FILE_BYTES = 4 << 20


class BucketedTable:
    """A table that is range-partitioned by an id column and sorted by it within each file.

    Range boundaries are quantiles of the ids, so buckets hold similar row counts whether the key is a row id
    or a person id. The last range is unbounded and is split as new ids fill it. The schema is fixed at
    creation. Only one writer is supported at a time, and any Parquet reader can read the table between updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: Buckets,
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self.path = path
        self.key = key
        self._schema = schema.toNullable()
        self._buckets = buckets
        self._state_path = f"{path}/{_STATE}"
        state = json.loads(self._storage.read_text(self._state_path) or "{}")
        if "last_ids" not in state:
            if self._storage.names(path):
                raise CourierError(
                    f"{path} has files but no {_STATE} with their ranges, so it cannot be updated"
                )
            self._last_ids = []
            self._rows_added = 0
            self._on_side_one = set()
            self._record(unsettled=())
            return
        if mismatched_columns := sorted(
            {name for name, _ in self._columns().items() ^ state["columns"].items()}
        ):
            raise SchemaError(
                f"{path} and its update differ in {', '.join(mismatched_columns)}"
            )
        self._last_ids = state["last_ids"]
        self._rows_added = state["rows_added"]
        self._on_side_one = set(state["on_side_one"])
        if state["unsettled"] or state["grown"]:
            log.warning("tidying up after a stopped update of %s", path)
            self._settle(state["unsettled"], state["grown"])

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given buckets."""
        if self.is_new():
            return self._no_rows()
        read_schema = StructType(
            [
                *self._schema,
                *(StructField(name, IntegerType()) for name in _PARTITION_COLUMNS),
            ]
        )
        df = self._spark.read.schema(read_schema).parquet(self.path)
        return (df if buckets is None else df.filter(_bucket_filter(buckets))).drop(
            *_PARTITION_COLUMNS
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows whose key could match one in `rows`, pruning other buckets and row groups."""
        if self.is_new():
            return self._no_rows()
        key = quoted(self.key)
        bucket_stats = (
            self._placed(rows)
            .groupBy("bucket")
            .agg(F.min(self._id), F.max(self._id))
            .collect()
        )
        ranges = sorted((low, high) for _, low, high in bucket_stats if low is not None)
        step = len(ranges) // _MAX_PUSHDOWN_RANGES + 1
        groups = (ranges[start : start + step] for start in range(0, len(ranges), step))
        predicates = [
            f"{key} IS NULL",
            *(f"{key} BETWEEN {group[0][0]} AND {group[-1][1]}" for group in groups),
        ]
        return self.read([row.bucket for row in bucket_stats]).filter(
            " OR ".join(predicates)
        )

    def buckets_of(self, rows: DataFrame) -> dict[int, int]:
        """Count the given rows by the bucket that their key maps to."""
        return dict(self._placed(rows).groupBy("bucket").count().collect())

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        return not self._rows_added

    def update(
        self,
        added: DataFrame,
        rewritten: Collection[int] = (),
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        regroup: bool = False,
    ) -> None:
        """Atomically append `added` and replace the existing rows of the `rewritten` buckets with what `keep` returns.

        `added` is evaluated more than once. Existing files in other buckets are untouched unless they need
        small-file compaction. Retained rows are shuffled only during compaction or with `regroup`, which is
        for a `keep` that does not preserve their partitioning.
        """
        added_counts = self.buckets_of(added)
        to_compact = set(filter(self._has_many_small_files, added_counts))
        rewritten = {*rewritten, *to_compact}
        if not added_counts and not rewritten:
            return
        last_ids = self._last_ids + self._cuts_of_open_range(added, added_counts)
        if last_ids != self._last_ids:
            rewritten.update(range(len(self._last_ids), len(last_ids) + 1))
        append_only = added_counts.keys() - rewritten

        new_df, retained_df = (
            self._placed(df, last_ids) for df in (added, keep(self.read(rewritten)))
        )
        if regroup or to_compact:
            output_df = retained_df.unionByName(new_df).hint("rebalance", "bucket")
        else:
            output_df = retained_df.unionByName(new_df.hint("rebalance", "bucket"))
        self._record(unsettled=rewritten | append_only)
        self._fill_spare_sides(output_df)
        self._last_ids, self._on_side_one = last_ids, self._on_side_one ^ rewritten
        self._rows_added += sum(added_counts.values())
        # Commit point: the update takes effect once this state is written.
        self._record(unsettled=rewritten, grown=append_only)
        self._settle(rewritten, append_only)

    def _cuts_of_open_range(
        self, added: DataFrame, added_counts: dict[int, int]
    ) -> list[int]:
        """Return split points for the last range if the new rows bring it to at least twice the target bucket size."""
        last_bucket = len(self._last_ids)
        if last_bucket not in added_counts:
            return []
        stored_ids = self.read([last_bucket]).select(self._id)
        total_rows = self._rows_added + sum(added_counts.values())
        target_rows = max(
            1, min(self._buckets.max_rows, total_rows / self._buckets.count)
        )
        num_parts = math.floor(
            (added_counts[last_bucket] + (0 if self.is_new() else stored_ids.count()))
            / target_rows
        )
        if num_parts < 2:
            return []
        ids = (
            self._placed(added)
            .filter(_bucket_filter([last_bucket]))
            .select(self._id)
            .union(stored_ids)
        )
        quantiles = [i / num_parts for i in range(1, num_parts)]
        return sorted(
            set(
                ids.agg(
                    percentile_approx("id", quantiles, max(10_000, 20 * num_parts))
                ).first()[0]
                or []
            )
        )

    def _fill_spare_sides(self, rows: DataFrame) -> None:
        staged_df = rows.withColumn(
            "side", (~_bucket_filter(self._on_side_one)).cast("int")
        )
        sorted_df = staged_df.sortWithinPartitions(
            *_PARTITION_COLUMNS, quoted(self.key)
        )
        writer = sorted_df.write.partitionBy(*_PARTITION_COLUMNS)
        # Use a random attempt id; with a shared one, Spark would also commit partial output left by a killed run.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).mode("append").parquet(self.path)

    def _settle(self, unsettled: Collection[int], grown: Collection[int]) -> None:
        """Clear the inactive side of `unsettled` buckets, and move new files of `grown` buckets to the active side."""

        def side_path(bucket: int, active: bool) -> str:
            return f"{self.path}/bucket={bucket:d}/side={int((bucket in self._on_side_one) == active)}"

        inactive_paths = filter(
            self._storage.exists, (side_path(bucket, False) for bucket in unsettled)
        )
        run_in_parallel(self._spark, partial(store, self._no_rows()), inactive_paths)
        moves = [
            (side_path(bucket, False), side_path(bucket, True)) for bucket in grown
        ]
        run_in_parallel(
            self._spark, lambda move: self._storage.move_files(*move), moves
        )
        self._record(unsettled=())

    def _record(self, unsettled: Collection[int], grown: Collection[int] = ()) -> None:
        """Write the state file, which tracks each bucket's active side.

        The inactive side may hold stale or uncommitted rows for `unsettled` buckets, and new rows for `grown` ones.
        """
        state = {
            "columns": self._columns(),
            "last_ids": self._last_ids,
            "rows_added": self._rows_added,
            "on_side_one": sorted(self._on_side_one),
            "unsettled": sorted(unsettled),
            "grown": sorted(grown),
        }
        self._storage.write_text(self._state_path, json.dumps(state))

    def _columns(self) -> dict[str, str]:
        return {
            field.name.lower(): field.dataType.simpleString() for field in self._schema
        }

    def _placed(
        self, rows: DataFrame, last_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Add a `bucket` column: the number of range upper bounds below the row's id, found by binary search."""
        last_ids = self._last_ids if last_ids is None else last_ids
        if not last_ids:
            return rows.withColumn("bucket", lit(0))
        steps = ", ".join(
            str(1 << power) for power in reversed(range(len(last_ids).bit_length()))
        )
        is_above = f"get(array({', '.join(f'{bound}L' for bound in last_ids)}), found + step - 1) < {quoted(self.key)}"
        search_expr = f"aggregate(array({steps}), 0, (found, step) -> IF({is_above}, found + step, found))"
        return rows.withColumn("bucket", expr(search_expr))

    @property
    def _id(self) -> Column:
        return col(quoted(self.key)).cast("long").alias("id")

    def _has_many_small_files(self, bucket: int) -> bool:
        summary = self._storage.summary(f"{self.path}/bucket={bucket:d}")
        return (
            bool(summary)
            and summary.file_count
            > _SPARE_FILES_PER_BUCKET + summary.byte_count // _SMALL_FILE_BYTES
        )

    def _no_rows(self) -> DataFrame:
        return create_small_df(self._spark, [], self._schema)


def _bucket_filter(buckets: Collection[int]) -> Column:
    return expr(f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false")
