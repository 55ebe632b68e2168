"""Skew-aware joins between a large fact table and a lookup table with one row per key."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cohort_courier.functions.text import quoted
from cohort_courier.session import get_shuffle_partitions
from cohort_courier.sources.workspace import WriteCounter, materialise, create_small_df

BROADCAST_BYTES = 64 << 20

_HASH_TABLE_BYTES = 32 << 20
_HASH_SLOTS = 1 << 16
_SPLITS_PER_TASK = 16
_FIELD_BYTES = 8
_SAMPLED_FILES = 1000
_OVERSIZED_FILE_BYTES = 2 << 30


class Lookup:
    """A lookup table. Join keys must be unique.

    The table's size is computed once. Up to BROADCAST_BYTES, or the session's broadcast threshold if that
    is higher, it is broadcast and the fact table is not shuffled. Above that limit, or if the session
    disables broadcasts, both sides are shuffled and each hot key is salted to spread it across tasks
    in proportion to its row count.
    """

    def __init__(
        self, rows: DataFrame, *keys: str, byte_count: int | None = None
    ) -> None:
        self.rows = rows
        self._keys = list(keys)
        self._byte_count = byte_count

    @classmethod
    def stored(cls, rows: DataFrame, *keys: str) -> Lookup:
        """Materialise an expensive DataFrame as a lookup, measuring its size during the write."""
        size_counter = WriteCounter(rows, _row_size_sql(rows))
        return cls(
            materialise(size_counter.rows, "lookup"),
            *keys,
            byte_count=size_counter.total,
        )

    @property
    def byte_count(self) -> int:
        if self._byte_count is None:
            self._byte_count = (
                self.rows.selectExpr(f"sum({_row_size_sql(self.rows)})").first()[0] or 0
            )
        return self._byte_count

    @property
    def fits_broadcast(self) -> bool:
        return self.byte_count <= _broadcast_limit(self.rows.sparkSession)

    def attach(
        self, facts: DataFrame, how: str = "left", fact_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup's non-key columns onto `facts`. An "inner" join drops unmatched rows.

        If the join keys are expensive to compute, pass `fact_keys`, a narrow table with each fact row's precomputed key.
        It is then used for skew detection, so `facts` is read only once.
        """
        if self.fits_broadcast:
            joined = facts.join(broadcast(self.rows), self._keys, how)
        else:
            joined = self._shuffled_join(
                facts, how, facts if fact_keys is None else fact_keys
            )
        value_cols = [name for name in self.rows.columns if name not in self._keys]
        return joined.selectExpr(*map(quoted, facts.columns + value_cols))

    def _shuffled_join(
        self, facts: DataFrame, how: str, fact_keys: DataFrame
    ) -> DataFrame:
        # Cast to a common type so an id hashes the same whether it is stored as int, bigint or decimal.
        keys = [
            col(field.name).try_cast(field.dataType)
            for field in self.rows.select(self._keys).schema
        ]
        # If a lookup partition fits in memory, use a shuffle hash join to avoid sorting the fact table.
        partition_bytes = self.byte_count / get_shuffle_partitions(facts.sparkSession)
        join_hint = "shuffle_hash" if partition_bytes <= _HASH_TABLE_BYTES else "merge"
        hot_slots = find_hot_slots(fact_keys, keys)
        if not hot_slots:
            return facts.join(self.rows.hint(join_hint), self._keys, how)
        # Salting by input partition id spreads even identical rows and is stable across task retries.
        salt = pmod(spark_partition_id(), col("_splits"))
        all_salts = explode(sequence(lit(0), col("_splits") - 1))
        salted_facts = with_split_counts(facts, keys, hot_slots).withColumn(
            "_salt", salt
        )
        replicated_lookup = with_split_counts(self.rows, keys, hot_slots).withColumn(
            "_salt", all_salts
        )
        return salted_facts.join(
            replicated_lookup.hint(join_hint), [*self._keys, "_salt"], how
        )


def find_hot_slots(rows: DataFrame, keys: Sequence[Column | str]) -> dict[int, int]:
    """Return the split count for each hash slot that holds more rows than the average task.

    Counting by slot instead of by key bounds the size of both the per-task hash table and the result.
    Splits are assigned to tasks at random, so each is much smaller than an average task. The total split
    count never exceeds the slot count, which keeps replication overhead below the size of the lookup.
    """
    counts_table = rows.groupBy(_slot(keys).alias("slot")).count().toArrow()
    slot_counts = dict(
        zip(counts_table["slot"].to_pylist(), counts_table["count"].to_pylist())
    )
    total = sum(slot_counts.values())
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    capped_tasks = min(num_tasks, _HASH_SLOTS // 2)
    num_splits = min(num_tasks * _SPLITS_PER_TASK, _HASH_SLOTS // 2)
    return {
        slot: math.ceil(count * num_splits / total)
        for slot, count in slot_counts.items()
        if count * capped_tasks > total
    }


def sample_by_file(
    rows: DataFrame, files: int = _SAMPLED_FILES, outsize: int = _OVERSIZED_FILE_BYTES
) -> DataFrame:
    """Sample about `files` of a table's input files for skew detection. The other files are never opened.

    A table partitioned by key on write has each hot key in one file, so files of at least `outsize` bytes are always
    included. A DataFrame that isn't read directly from a single file-based table is returned unsampled.
    """
    num_files = len(rows.inputFiles())
    if num_files <= files:
        return rows
    try:
        metadata = rows.metadataColumn("_metadata")
        is_sampled = pmod(xxhash64(metadata["file_path"]), lit(num_files)) < files
        return rows.filter(is_sampled | (metadata["file_size"] >= outsize))
    except AnalysisException:
        return rows


def with_split_counts(
    rows: DataFrame, keys: Sequence[Column | str], hot: dict[int, int]
) -> DataFrame:
    """Add a `_splits` column: the split count for keys in a hot slot, otherwise 1."""
    split_counts = broadcast(
        create_small_df(rows.sparkSession, hot.items(), "_slot long, _splits int")
    )
    joined = rows.withColumn("_slot", _slot(keys)).join(split_counts, "_slot", "left")
    return joined.withColumn("_splits", coalesce("_splits", lit(1))).drop("_slot")


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if the session disables broadcasts."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    threshold_bytes = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return max(threshold_bytes, BROADCAST_BYTES) if threshold_bytes > 0 else -1


def _slot(keys: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*keys), lit(_HASH_SLOTS))


def _row_size_sql(rows: DataFrame) -> str:
    """Return SQL that estimates a row's size in Spark's internal format: one word for the null bitmap, plus its fields."""
    return " + ".join(
        [
            f"{_FIELD_BYTES}L",
            *(_bytes(quoted(field.name), field.dataType) for field in rows.schema),
        ]
    )


def _bytes(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's size: one 8-byte word, plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        payload_size = f"octet_length({value})"
    elif isinstance(kind, ArrayType):
        payload_size = f"aggregate({value}, 16L, (total, item) -> total + {_bytes('item', kind.elementType)})"
    elif isinstance(kind, StructType):
        payload_size = " + ".join(
            _bytes(f"{value}.{quoted(field.name)}", field.dataType) for field in kind
        )
    else:
        return f"{_FIELD_BYTES}L"
    return f"{_FIELD_BYTES}L + coalesce({payload_size}, 0)"
