"""Tests for writing and parsing delivery files. The malformed strings and corrupt files are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from cohort_courier import DeliveryError, SchemaError
from cohort_courier.operators.comparison import find_mismatched_records, verify_file
from cohort_courier.sources.delimited import (
    BACKSLASH,
    DOUBLED,
    simulate_roundtrip,
    check_writable,
)
from cohort_courier.sources.delivery import Delivery
from cohort_courier.sources.loading import load_file
from cohort_courier.sources.records import DeliveredFile
from cohort_courier.sources.workspace import create_small_df
from tests.support import to_multiset, read_file_bytes, to_sorted_tuples

PADDING = "".join(map(chr, range(33)))
SHORT_TEXTS = [
    None,
    *(
        "".join(text)
        for length in range(5)
        for text in product('a"\\|\n\r \0', repeat=length)
    ),
]

parametrize_dialects = pytest.mark.parametrize(
    "dialect", [BACKSLASH, DOUBLED], ids=["backslash", "doubled"]
)


def quote_field(text, dialect):
    text = text or ""
    text = (
        text.strip(PADDING).replace("\\", "\\\\").replace('"', '\\"')
        if dialect.trims
        else text.replace('"', '""')
    )
    return f'"{text}"'


def make_delivered_file(spark, tmp_path, text, dialect=BACKSLASH):
    (tmp_path / "FILE.csv").write_bytes(text.encode())
    return DeliveredFile(spark, str(tmp_path / "FILE.csv"), dialect)


@parametrize_dialects
@pytest.mark.parametrize("single_files", [False, True], ids=["pieces", "single"])
def test_short_strings_roundtrip_across_split_boundaries(
    spark, tmp_path, configure, dialect, single_files
):
    df = spark.createDataFrame(
        pa.table({"a": SHORT_TEXTS, "b": SHORT_TEXTS[::-1]})
    ).repartition(40)
    delivery = Delivery(spark, str(tmp_path), dialect, single_files)
    assert delivery.write_table("texts", df) == len(SHORT_TEXTS)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1009",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    file = delivery.file("texts")
    records = sorted(
        f"{quote_field(a, dialect)}|{quote_field(b, dialect)}"
        for a, b in zip(SHORT_TEXTS, SHORT_TEXTS[::-1])
    )
    assert to_sorted_tuples(file.records().withColumn("sound", file.has_fields(2))) == [
        (record, True) for record in records
    ]
    assert to_multiset(file.rows(df.schema)) == to_multiset(
        simulate_roundtrip(df, dialect)
    )
    assert file.record_marks().count() == len(SHORT_TEXTS)


@parametrize_dialects
def test_record_identical_to_header_is_preserved(spark, tmp_path, dialect):
    df = create_small_df(spark, [('a "b".c',), (None,), ("|",)], '`a "b".c` string')
    delivery = Delivery(spark, str(tmp_path), dialect, single_files=True)
    delivery.write_table("names", df)
    assert to_multiset(delivery.file("names").text_rows()) == to_multiset(df)


def test_serializes_each_data_type(spark, tmp_path):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    values = (
        -(2**63),
        1e10,
        Decimal("1.50"),
        True,
        date(1, 2, 3),
        timestamp,
        timestamp,
    )
    schema = "a long, b double, c decimal(5,2), d boolean, e date, f timestamp, g timestamp_ntz"
    df = create_small_df(spark, [values], schema)
    delivery = Delivery(spark, str(tmp_path))
    delivery.write_table("types", df)
    assert read_file_bytes(tmp_path / "DATAFILES/TYPES.csv") == (
        b'"a"|"b"|"c"|"d"|"e"|"f"|"g"\n'
        b'"-9223372036854775808"|"1.0E10"|"1.50"|"true"|"0001-02-03"|"1969-12-31 23:59:59"|"1969-12-31 23:59:59"\n'
    )
    assert to_sorted_tuples(verify_file(df, delivery.file("types"))) == [(1, 1, True)]


@pytest.mark.parametrize("single_files", [False, True])
def test_empty_table_writes_header_only(spark, tmp_path, single_files):
    delivery = Delivery(spark, str(tmp_path), single_files=single_files)
    assert delivery.write_table("none", spark.range(5).filter("id < 0")) == 0
    assert read_file_bytes(tmp_path / "DATAFILES/NONE.csv") == b'"id"\n'
    assert delivery.file("none").records().count() == 0


@pytest.mark.parametrize(
    "columns",
    ["a array<int>", "a struct<b:int>", "a map<int,int>", "a binary", "a int, A int"],
)
def test_rejects_unsupported_types_and_duplicate_columns(spark, columns):
    with pytest.raises(SchemaError, match="added.a"):
        check_writable("added", StructType.fromDDL(columns))


VALID_RECORDS = ['"1"|"x"|""', '"1"|"x"|""', '"2"|""|"5"', '"3"|"5"|""']


@pytest.mark.parametrize(
    ("records", "damage"),
    [
        (VALID_RECORDS[::-1], []),
        (VALID_RECORDS[1:], [(1, 2, 1, "lost")]),
        (
            VALID_RECORDS[2:] + [VALID_RECORDS[3]] * 2,
            [(1, 2, 0, "lost"), (3, 1, 3, "extra")],
        ),
        (VALID_RECORDS[:3] + ['"3"|""|"5"'], [(3, 1, 1, "altered")]),
        (VALID_RECORDS[:3] + ['"3"|"5"|"n/a"'], [(3, 1, 1, "altered")]),
        (VALID_RECORDS[:3] + ['"3"|"5"'], [(3, 1, 1, "altered")]),
    ],
    ids=[
        "reordered",
        "copy lost",
        "pair swapped",
        "value moved",
        "junk for null",
        "null field cut",
    ],
)
def test_detects_corruption_and_reports_mismatched_keys(
    spark, tmp_path, records, damage
):
    rows = [(1, " x", None), (1, "x", None), (2, "", 5), (3, "5", None)]
    extract_df = create_small_df(spark, rows, "id long, a string, b long")
    file = make_delivered_file(
        spark, tmp_path, "\n".join(['"id"|"a"|"b"', *records, ""])
    )
    assert to_sorted_tuples(verify_file(extract_df, file)) == [
        (4, len(records), not damage)
    ]
    assert to_sorted_tuples(find_mismatched_records(extract_df, file, "id")) == damage


@parametrize_dialects
def test_load_quarantines_malformed_records_with_raw_text_and_reason(
    spark, tmp_path, dialect
):
    malformed = [
        (None, "bad_value", '"x"|"1.0"|"a"'),
        (3, "bad_value", '"3"|"n/a"|"a|\nb"'),
        (4, "wrong_field_count", '"4"|"n/a"'),
        (5, "wrong_field_count", '"5"|"1.0"|"a"|""'),
        (6, "wrong_field_count", '"6"|"1.0"|"cut sho'),
    ]
    lines = [
        '"id"|"amount"|"remark"',
        '"1"|"2.5"|"a\nb"',
        '"2"|""|""',
        *(record for _, _, record in malformed),
    ]
    file = make_delivered_file(spark, tmp_path, "\n".join(lines), dialect)
    paths = str(tmp_path / "rows"), str(tmp_path / "quarantine")
    loaded = load_file(
        file, StructType.fromDDL("id long, amount double, remark string"), *paths
    )
    assert to_sorted_tuples(loaded.rows) == [(1, 2.5, "a\nb"), (2, None, None)]
    assert to_sorted_tuples(loaded.quarantine) == malformed
    with pytest.raises(DeliveryError, match="header"):
        load_file(
            file, StructType.fromDDL("id long, remark string, amount double"), *paths
        )


@parametrize_dialects
@pytest.mark.parametrize("block_bytes", [53, 1_000_000])
def test_missing_quote_or_invalid_line_does_not_corrupt_other_records(
    spark, tmp_path, configure, dialect, block_bytes
):
    def serialize_row(row):
        return "|".join(quote_field(value and str(value), dialect) for value in row)

    payloads = [("plain", None), (None, "a|b"), ("three\n\nlines", 'and "more"\nhere')]
    rows = []
    lines = ['"id"|"a"|"b"']
    valid_rows = []
    corrupt_records = []

    def add_valid_record():
        valid_rows.append((len(rows) + 1, *payloads[len(valid_rows) % 3]))
        rows.append(valid_rows[-1])
        lines.append(serialize_row(valid_rows[-1]))

    for payload, quote_index in product(
        [("plain", None), (None, "last"), ("two\nlines", "last")], range(6)
    ):
        add_valid_record()
        rows.append((len(rows) + 1, *payload))
        parts = serialize_row(rows[-1]).split('"')
        corrupt_records.append(
            '"'.join(parts[: quote_index + 1]) + '"'.join(parts[quote_index + 1 :])
        )
        lines.append(corrupt_records[-1])
    for invalid_line in ("a stray line", 'one " quote', '"half', 'half"'):
        add_valid_record()
        corrupt_records.append(invalid_line)
        lines.append(invalid_line)
    add_valid_record()

    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    file = make_delivered_file(spark, tmp_path, "\n".join([*lines, ""]), dialect)
    extract_df = create_small_df(spark, rows, "id long, a string, b string")
    loaded = load_file(
        file, extract_df.schema, str(tmp_path / "rows"), str(tmp_path / "quarantine")
    )
    assert to_sorted_tuples(loaded.rows) == valid_rows
    assert to_sorted_tuples(loaded.quarantine.select("record")) == sorted(
        zip(corrupt_records)
    )
    assert to_sorted_tuples(verify_file(extract_df, file)) == [
        (len(rows), len(rows) + 4, False)
    ]
    assert {
        row[0] for row in to_multiset(find_mismatched_records(extract_df, file, "id"))
    } == {None, *range(2, 37, 2)}
