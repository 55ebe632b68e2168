"""The CSV format of delivery files: UTF-8, pipe-delimited, one header row and every field double-quoted.

A table is stored as a single file or as a folder of part files that form the full file when concatenated
in name order. The first part contains only the header.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from cohort_courier.errors import SchemaError
from cohort_courier.functions.text import quoted, strip_padding
from cohort_courier.sources.storage import Storage
from cohort_courier.sources.workspace import WriteCounter

HEADER_PART_FILE = "header.csv"
PART_FILE_GLOB = "part-*"
CORRUPT_RECORD_COLUMN = "_malformed"

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_RECORDS_PER_PART = 1_000_000
# The delivery folder is sent as is, so suppress _SUCCESS markers and, on mounted folders, hidden checksum files.
_NO_MARKER_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_FLAT_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    DayTimeIntervalType,
    YearMonthIntervalType,
)


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect: the escape character for embedded quotes, and whether whitespace is trimmed."""

    escape: str
    trims: bool

    @property
    def options(self) -> dict[str, str]:
        return {
            "sep": "|",
            "quote": '"',
            "escape": self.escape,
            # With doubled quotes this defaults to NUL, which drops NUL characters from the data.
            "charToEscapeQuoteEscaping": self.escape,
            # If unset, the reader auto-detects the line separator and normalizes CRLF inside fields.
            "lineSep": "\n",
            "timeZone": "UTC",
        }

    def lines(self, rows: Iterable[Iterable]) -> str:
        """Serialize a few rows, such as a header, a manifest or row counts, to CSV text."""
        buffer = io.StringIO()
        csv.writer(buffer, **self._csv_format).writerows(rows)
        return buffer.getvalue()

    def fields(self, text: str) -> list[list[str]]:
        """Parse CSV text into rows of fields; the inverse of `lines`."""
        return list(csv.reader(io.StringIO(text, newline=""), **self._csv_format))

    @property
    def _csv_format(self) -> dict:
        escape_options = (
            {}
            if self.escape == '"'
            else {"doublequote": False, "escapechar": self.escape}
        )
        return {
            "delimiter": "|",
            "quoting": csv.QUOTE_ALL,
            "lineterminator": "\n",
            **escape_options,
        }


BACKSLASH = Dialect(escape="\\", trims=True)
DOUBLED = Dialect(escape='"', trims=False)
DIALECTS = {"backslash": BACKSLASH, "doubled": DOUBLED}


def is_csv_compatible(data_type: DataType) -> bool:
    """Return True if the type can be written to CSV and read back; nested and binary types cannot."""
    return isinstance(data_type, _FLAT_TYPES)


def check_writable(table: str, schema: StructType) -> None:
    """Raise SchemaError if a column has a type that CSV does not support, or a duplicate or multiline name."""
    names = [name.lower() for name in schema.names]
    for field in schema:
        if not is_csv_compatible(field.dataType):
            raise SchemaError(
                f"{table}.{field.name}: a delimited file cannot hold {field.dataType.simpleString()}"
            )
        if names.count(field.name.lower()) > 1 or "\n" in field.name:
            raise SchemaError(
                f"{table}.{field.name}: every column needs a one-line name of its own"
            )


def csv_writer(
    df: DataFrame, dialect: Dialect, records_per_file: int = _RECORDS_PER_PART
) -> DataFrameWriter:
    """Return a CSV writer that overwrites any output left at the same path by an earlier attempt."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            **dialect.options,
            **_NO_MARKER_FILE_OPTIONS,
            quoteAll=True,
            ignoreLeadingWhiteSpace=dialect.trims,
            ignoreTrailingWhiteSpace=dialect.trims,
            timestampFormat=_TIMESTAMP_FORMAT,
            timestampNTZFormat=_TIMESTAMP_FORMAT,
            maxRecordsPerFile=records_per_file,
        )
    )


def csv_reader(
    spark: SparkSession, schema: StructType, dialect: Dialect
) -> DataFrameReader:
    """Return a multiline CSV reader. Files are not splittable, so use it for part files and others of bounded size."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**dialect.options, multiLine=True, mode="FAILFAST")
    )


def write_part_files(df: DataFrame, path: str, dialect: Dialect) -> int:
    """Write a DataFrame as a folder of per-task part files plus a header, and return the record count."""
    counter = WriteCounter(df)
    csv_writer(counter.rows, dialect).save(path)
    write_header(df, path, dialect)
    return counter.total


def write_header(df: DataFrame, path: str, dialect: Dialect) -> None:
    Storage(df.sparkSession).write_text(
        f"{path}/{HEADER_PART_FILE}", dialect.lines([df.columns])
    )


def simulate_roundtrip(df: DataFrame, dialect: Dialect) -> DataFrame:
    """Simulate a CSV round trip: drop fractional seconds, trim per the dialect and convert empty strings to null."""

    def roundtrip_expr(column: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return f"nullif({strip_padding(column) if dialect.trims else column}, '')"
        if isinstance(data_type, TimestampType):
            return f"timestamp_seconds(unix_seconds({column}))"
        if isinstance(data_type, TimestampNTZType):
            return f"CAST(substring_index(CAST({column} AS string), '.', 1) AS timestamp_ntz)"
        return column

    columns = {quoted(field.name): field.dataType for field in df.schema}
    return df.selectExpr(
        *(
            f"{roundtrip_expr(name, data_type)} AS {name}"
            for name, data_type in columns.items()
        )
    )
