"""Loads a delivered file into a typed table, as the receiver would, and quarantines malformed records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cohort_courier.sources.delimited import CORRUPT_RECORD_COLUMN
from cohort_courier.sources.records import DeliveredFile
from cohort_courier.sources.workspace import WriteCounter, store


class LoadResult(NamedTuple):
    """The valid typed rows, and the quarantined records with their id (if parseable), `reason` and raw `record`."""

    rows: DataFrame
    quarantine: DataFrame


def load_file(
    file: DeliveredFile, schema: StructType, table_path: str, quarantine_path: str
) -> LoadResult:
    """Validate the header, then write each record to the target or quarantine table. A valid file is read only once."""
    file.check_header(schema.names)
    row = col("row")
    parsed_df = file.records().withColumn(
        "row", file.parse(schema, keep_malformed=True)
    )
    flagged_df = parsed_df.withColumn("sound", row[CORRUPT_RECORD_COLUMN].isNull())

    rejects = WriteCounter(flagged_df, "NOT sound")
    valid_df = store(
        rejects.rows.filter("sound").select("row.*").drop(CORRUPT_RECORD_COLUMN),
        table_path,
    )

    reason = when(file.has_fields(len(schema)), "bad_value").otherwise(
        "wrong_field_count"
    )
    row_id = row[schema.names[0]].alias(schema.names[0])
    bad_df = flagged_df.filter("NOT sound" if rejects.total else "false").select(
        row_id, reason.alias("reason"), "record"
    )
    return LoadResult(valid_df, store(bad_df, quarantine_path))
