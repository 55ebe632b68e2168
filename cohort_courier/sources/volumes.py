"""Split a table into bounded files ordered by id, each with its own header, for recipients with a file size limit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    regexp_extract,
    spark_partition_id,
    substring_index,
)

from cohort_courier.functions.running import with_exclusive_running_total
from cohort_courier.session import get_shuffle_partitions
from cohort_courier.sources import delimited
from cohort_courier.sources.delivery import DATA_FOLDER, VOLUME_INDEX, Delivery
from cohort_courier.sources.workspace import WriteCounter, materialise

_ROWS_PER_TASK = 2_000_000
_FILE_NAME_PATTERN = r"^(.*)/part-(\d+)-[^/]*c(\d+)\.csv$"


def write_volumes(
    delivery: Delivery, table: str, df: DataFrame, id_column: str, max_records: int
) -> DataFrame:
    """Write the data files and an index to DATAFILES/<TABLE>/. Return the index, built from the written files."""
    relative_folder = f"{DATA_FOLDER}/{table.upper()}"
    folder = f"{delivery.folder}/{relative_folder}"
    row_count = df.count()
    # Each task leaves one partial file, so capping tasks at the minimum file count yields at most twice that many files.
    num_partitions = min(
        math.ceil(row_count / max_records),
        max(get_shuffle_partitions(delivery.spark), row_count // _ROWS_PER_TASK),
    )
    # Use the input partition id as a tiebreaker, so the rows of a skewed key can span several range partitions.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(max(num_partitions, 1), id_column, "_origin")
        .sortWithinPartitions(id_column)
        .drop("_origin")
    )
    delimited.csv_writer(sorted_df, delivery.dialect, max_records).option(
        "header", True
    ).save(folder)

    written_df = (
        delimited.csv_reader(delivery.spark, df.schema, delivery.dialect)
        .option("header", True)
        .load(folder)
    )
    index_df = materialise(
        _build_index(written_df, id_column, relative_folder), "index"
    )
    delimited.write_part_files(
        index_df.orderBy("file_no"), f"{folder}/{VOLUME_INDEX}", delivery.dialect
    )
    return index_df


def _build_index(
    written_df: DataFrame, id_column: str, relative_folder: str
) -> DataFrame:
    """Return one row per file, numbered in id order. Only the per-task file counts are summed in a single partition."""
    file_stats_df = written_df.groupBy(col("_metadata.file_path").alias("file")).agg(
        count("*").alias("record_count"),
        F.min(id_column).alias("first_id"),
        F.max(id_column).alias("last_id"),
    )
    record_counter = WriteCounter(file_stats_df, "record_count")
    # Spark file names contain the task number, which follows id range order, and a sequence number within the task.
    files_df = materialise(record_counter.rows, "files").withColumns(
        {
            "folder": regexp_extract("file", _FILE_NAME_PATTERN, 1),
            "task": regexp_extract("file", _FILE_NAME_PATTERN, 2).cast("int"),
            "sequence": regexp_extract("file", _FILE_NAME_PATTERN, 3).cast("int"),
        }
    )
    return with_exclusive_running_total(
        files_df, "files_before", lit(1), "folder", "task", ["sequence"]
    ).select(
        (col("files_before") + 1).cast("int").alias("file_no"),
        concat_ws("/", lit(relative_folder), substring_index("file", "/", -1)).alias(
            "path"
        ),
        "record_count",
        "first_id",
        "last_id",
        lit(record_counter.total).cast("long").alias("total_records"),
    )
