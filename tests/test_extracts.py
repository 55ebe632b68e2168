import re
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, struct

from cohort_courier import SchemaError, examples
from cohort_courier.model import column_types
from cohort_courier.operators.extracts import EXTRACTS, SchemaMismatch
from cohort_courier.plans import extracts, quality
from tests.support import (
    to_multiset,
    read_file_bytes,
    read_file_records,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.warehouse import (
    make_arrow_table,
    make_df,
    rows_to_dicts,
    make_edge_case_rows,
    table_path,
    write_warehouse,
)


@pytest.mark.parametrize("table", EXTRACTS)
def test_extract_prunes_withheld_columns_and_avoids_shuffle(spark, tmp_path, table):
    write_warehouse(tmp_path, **{table: []})
    plan = get_physical_plan(
        EXTRACTS[table].apply(spark.read.parquet(str(table_path(tmp_path, table))))
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        name for name in column_types(table) if name not in EXTRACTS[table].withheld
    ]
    assert "Exchange" not in plan


def test_extract_schemas_match_receiver_spec(spark):
    dtypes = {
        table: extract.apply(make_df(spark, table, "")).dtypes
        for table, extract in EXTRACTS.items()
    }
    assert [len(columns) for columns in dtypes.values()] == [
        15,
        5,
        17,
        15,
        22,
        15,
        14,
        20,
        18,
        7,
        8,
        6,
        13,
        7,
        6,
    ]
    assert (
        sum(dtype == "timestamp" for columns in dtypes.values() for _, dtype in columns)
        == 31
    )
    uppercase_tables = {
        table
        for table, columns in dtypes.items()
        if any(name.isupper() for name, _ in columns)
    }
    assert uppercase_tables == {"device_exposure"}


@pytest.mark.parametrize(
    ("job", "table", "blank"),
    [
        (
            extracts.extract_device_exposure,
            "device_exposure",
            {"UNIQUE_DEVICE_ID", "VISIT_DETAIL_ID"},
        ),
        (
            extracts.extract_care_site,
            "care_site",
            {"location_id", "care_site_source_value", "place_of_service_source_value"},
        ),
        (extracts.extract_death, "death", {"cause_source_value"}),
    ],
)
def test_stored_table_is_exported_with_row_count(
    spark, tmp_path, placed, job, table, blank
):
    rows = make_edge_case_rows(table)
    job(
        spark,
        write_warehouse(tmp_path / "in", **{table: rows}),
        placed().changed("tables", derived=()),
    )
    records = read_file_records(tmp_path / f"delivery/DATAFILES/{table.upper()}.csv")
    assert {
        name for name in records[0] if not any(record[name] for record in records)
    } == blank
    assert len(records) == len(rows)
    expected_counts = f'"table_name"|"row_count"\n"{table.upper()}"|"{len(rows)}"\n'
    assert (
        read_file_bytes(tmp_path / "delivery/DATA_COUNTS.csv")
        == expected_counts.encode()
    )


def test_extract_ignores_column_case_order_and_unused_columns(spark, configure):
    configure({"spark.sql.caseSensitive": "true"})
    source_df = spark.createDataFrame(
        make_arrow_table("drug_exposure", make_edge_case_rows("drug_exposure"))
    )
    modified_df = source_df.select(
        [
            col(name).alias(name.title())
            for name in source_df.columns[::-1]
            if name != "sig"
        ]
    )
    modified_df = modified_df.withColumns(
        {"remark": array(lit(1)), "Stop_Reason": lit(b"x")}
    )
    expected, actual = (
        EXTRACTS["drug_exposure"].apply(df) for df in (source_df, modified_df)
    )
    assert (actual.dtypes, to_multiset(actual)) == (
        expected.dtypes,
        to_multiset(expected),
    )


def test_schema_validation_reports_missing_nested_and_binary_columns(spark):
    source_df = (
        make_df(spark, "location", "")
        .drop("city")
        .withColumns({"zip": struct("state"), "county": lit(b"x")})
    )
    expected = [
        SchemaMismatch("missing_column", "city"),
        SchemaMismatch("unsupported_type", "zip"),
        SchemaMismatch("unsupported_type", "county"),
    ]
    assert EXTRACTS["location"].misfits(source_df.schema) == expected
    with pytest.raises(SchemaError, match="location: missing_column city"):
        EXTRACTS["location"].apply(source_df)


def test_string_timestamp_parsing_follows_error_policy(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    expected_by_input = {
        "2024-03-31 02:30:00.5": datetime(2024, 3, 31, 2, 30, 0, 500_000),
        "2024-01-02": datetime(2024, 1, 2),
        "2024-01-02T05:00:00+02:00": datetime(2024, 1, 2, 3),
        " ": None,
        None: None,
        "2024-02-30": None,
    }
    source_df = make_df(
        spark, "death", "person_id cause_source_value", *enumerate(expected_by_input)
    )
    source_df = source_df.withColumn("death_datetime", col("cause_source_value"))

    def parse_timestamps(df, policy):
        return [
            ts
            for _, ts in to_sorted_tuples(
                EXTRACTS["death"]
                .apply(df, policy)
                .select("person_id", "death_datetime")
            )
        ]

    assert parse_timestamps(source_df, "null") == list(expected_by_input.values())
    assert (
        parse_timestamps(source_df.filter("person_id < 5"), "fail")
        == list(expected_by_input.values())[:5]
    )
    with pytest.raises(PySparkException, match="death.death_datetime") as exc_info:
        parse_timestamps(source_df, "fail")
    assert "2024-02-30" not in str(exc_info.value)


def test_malformed_time_fails_job_under_strict_policy(spark, tmp_path):
    strict = examples.SITE.changed("tables", on_bad_time="fail")
    time_strings = ("08:05", " ", None, "noon")
    rows = rows_to_dicts(
        "measurement_date measurement_time",
        *((date(2020, 1, 1), text) for text in time_strings),
    )
    valid_df = quality.normalise_text_times(
        spark, write_warehouse(tmp_path / "sound", measurement=rows[:3]), strict
    )
    assert to_sorted_tuples(valid_df.select("status")) == [
        ("missing",),
        ("missing",),
        ("ok",),
    ]
    with pytest.raises(PySparkException, match="column measurement_time"):
        quality.normalise_text_times(
            spark, write_warehouse(tmp_path / "bad", measurement=rows), strict
        ).collect()


def test_manifest_preserves_special_characters_and_applies_column_prefix(
    spark, empty, placed, tmp_path
):
    settings = placed().changed(
        "site", name=' A|"B"\\\nC ', phenotype_column_prefix="STUDY_"
    )
    extracts.manifest(spark, empty, settings.changed("schedule", latency_days=-1))
    header, record = (
        read_file_bytes(tmp_path / "delivery/MANIFEST.csv").decode().split("\n", 1)
    )
    assert (
        '"VOCABULARY_VERSION"|"STUDY_PHENOTYPE_YN"|"STUDY_PHENOTYPE_VERSION"' in header
    )
    assert record.startswith('"VALE"|" A|""B""\\\nC "|')
    assert record.endswith(
        '|""|"Y"|""|"N"|"NA"|"2024-03-15"|"2024-03-16"|"2024-03-15"\n'
    )
