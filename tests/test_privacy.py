"""Tests for date shifting, identifier leaks and delivery audits. All secrets and identifiers are synthetic."""

import dataclasses
from collections import Counter
from datetime import date, datetime, timedelta
from importlib.resources import files

import pytest
from pyspark.sql.functions import col, expr, lit, unix_date

from cohort_courier import DeliveryError, SchemaError, SettingsError, examples
from cohort_courier.functions.hashing import KEY_PATTERN
from cohort_courier.operators.privacy import shift_dates
from cohort_courier.plans import extracts, privacy, statements, submissions
from cohort_courier.plans.run import JobContext
from cohort_courier.sources.delimited import simulate_roundtrip
from tests.support import (
    to_multiset,
    read_file_bytes,
    read_file_records,
    to_sorted_tuples,
)
from tests.warehouse import rows_to_dicts, make_edge_case_rows, write_warehouse


def get_shift_days(spark, secret, person_count):
    df = spark.range(person_count).select(
        col("id").alias("person_id"), expr("DATE '1970-01-01' AS day")
    )
    return [
        days
        for _, days in to_sorted_tuples(
            shift_dates(df, secret, 30).select("person_id", unix_date("day"))
        )
    ]


def test_shifts_are_uniformly_distributed_and_depend_on_secret(spark):
    shifts = get_shift_days(spark, "one", 61_000)
    assert sorted(set(shifts)) == list(range(-30, 31))
    assert all(850 < count < 1150 for count in Counter(shifts).values())
    assert (
        get_shift_days(spark, "one", 100)
        == shifts[:100]
        != get_shift_days(spark, "two", 100)
    )


def test_all_dates_and_timestamps_shift_by_per_person_offset(
    spark, odd, placed, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    report = to_sorted_tuples(
        submissions.export_date_shifted(spark, odd, placed(examples.DATE_SHIFT))
    )
    offset_pairs = {
        (person, shifted - original) for _, _, person, original, shifted in report
    }
    offsets = dict(offset_pairs)
    assert len(offsets) == len(offset_pairs) and max(
        map(abs, offsets.values())
    ) <= timedelta(30)

    def format_expected(value, person):
        if value is None:
            return ""
        return (
            f"{value + offsets[person]:%Y-%m-%d %H:%M:%S}"
            if isinstance(value, (date, datetime))
            else str(value)
        )

    for table in examples.DATE_SHIFT.tables.built_in:
        records = read_file_records(
            tmp_path / f"delivery/DATAFILES/{table.upper()}.csv"
        )
        columns = [
            name
            for name in records[0]
            if name.endswith(("_date", "_datetime", "person_id"))
        ]
        expected = sorted(
            [format_expected(row[name], row["person_id"]) for name in columns]
            for row in make_edge_case_rows(table)
        )
        assert (
            sorted([record[name] for name in columns] for record in records) == expected
        )
        assert sum(row[0] == table.upper() for row in report) == len(records)

    (manifest,) = read_file_records(tmp_path / "delivery/MANIFEST.csv")
    assert (manifest["SHIFT_DATE_YN"], manifest["MAX_NUM_SHIFT_DAYS"]) == ("Y", "30")
    assert examples.DATE_SHIFT.date_shift.secret.encode() not in read_file_bytes(
        tmp_path / "delivery"
    )


@pytest.mark.parametrize(
    ("upstream", "declared"), [("NA", "30"), ("7", "37"), ("UNKNOWN", "UNKNOWN")]
)
def test_declared_shift_includes_upstream_shift(upstream, declared):
    site = examples.SITE.changed(
        "site", dates_shifted=upstream != "NA", max_shift_days=upstream
    ).site
    assert site.shifted_by(30).max_shift_days == declared


def test_redacts_only_text_that_leaks_identifiers(spark, placed, tmp_path):
    text_rows = [
        (1, 1, "see mrn-1"),
        (2, 1, "lives at 1 ELM ST."),
        (3, 1, "fine"),
        (4, 2, "not my MRN-1"),
    ]
    warehouse = write_warehouse(
        tmp_path / "in",
        person=rows_to_dicts(
            "person_id person_source_value location_id",
            (1, "MRN-1", 5),
            (2, "MRN-2", None),
        ),
        location=rows_to_dicts("location_id address_1", (5, " 1 Elm St ")),
        pre_cohort=rows_to_dicts("person_id", (1,), (2,)),
        observation=rows_to_dicts(
            "observation_id person_id value_as_string", *text_rows
        ),
        note=rows_to_dicts("note_id person_id note_text", *text_rows),
    )
    report = privacy.export_without_leaks(spark, warehouse, placed(examples.FREE_TEXT))
    assert to_sorted_tuples(report) == [("NOTE", 4, 2, 2), ("OBSERVATION", 4, 2, 2)]
    observations = read_file_records(tmp_path / "delivery/DATAFILES/OBSERVATION.csv")
    assert sorted(record["value_as_string"] for record in observations) == [
        "",
        "",
        "fine",
        "not my MRN-1",
    ]
    notes = read_file_records(tmp_path / "delivery/DATAFILES/NOTE.csv")
    assert sorted(record["note_text"] for record in notes) == [
        "",
        "",
        "fine",
        "not my MRN-1",
    ]


def test_redaction_preserves_note_selection_and_other_columns(spark, sample, placed):
    settings = placed(examples.FREE_TEXT)
    assert all(
        row.blanked_count
        for row in privacy.export_without_leaks(spark, sample, settings).collect()
    )
    selected_df = statements.export_notes(spark, sample)
    delivery = JobContext(spark, sample, settings).delivery
    exported_df = delivery.file("note").rows(selected_df.schema)
    assert to_multiset(exported_df.drop("note_text")) == to_multiset(
        simulate_roundtrip(selected_df.drop("note_text"), delivery.dialect)
    )


@pytest.mark.parametrize(
    "columns", ["person_id, note_text", "note_id, note_text AS body"]
)
def test_rejects_statement_missing_columns_required_for_redaction(
    spark, odd, placed, tmp_path, columns
):
    settings = dataclasses.replace(
        placed(examples.FREE_TEXT), statements={"note": f"SELECT {columns} FROM note"}
    )
    with pytest.raises(SchemaError, match="passes on note_id and note_text"):
        privacy.export_without_leaks(spark, odd, settings)
    assert not (tmp_path / "delivery").exists()


def test_examples_contain_no_secrets():
    contents = "".join(
        file.read_text() for file in files(examples).iterdir() if file.is_file()
    )
    assert (
        examples.DATE_SHIFT.date_shift.reveal_secret() not in contents
        and "\nsecret =" not in contents
    )


def test_key_can_be_redacted_from_query_plans(spark, configure, capsys):
    configure({"spark.sql.redaction.string.regex": KEY_PATTERN})
    shift_dates(
        spark.range(1).selectExpr("id AS person_id", "current_date() AS day"),
        "hush",
        30,
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "sha2" in plan and "key-" not in plan and "hush" not in plan


def test_shifted_submission_rejects_unshifted_extract(spark, odd, placed):
    settings = placed(examples.DATE_SHIFT, tables=("measurement",))
    submissions.export_date_shifted(spark, odd, settings)
    with pytest.raises(DeliveryError, match="output.amend"):
        extracts.extract_measurement(spark, odd, settings)


def test_date_shift_requires_secret_and_person_id(spark, odd, placed):
    with pytest.raises(SettingsError, match="secret"):
        submissions.export_date_shifted(spark, odd, placed())
    with pytest.raises(SchemaError, match="without person_id"):
        shift_dates(spark.sql("SELECT current_date() AS day"), "hush", 30)


@pytest.mark.parametrize("column", ["address_1", "door_code"])
def test_audit_fails_on_value_in_redacted_or_unknown_column(spark, odd, placed, column):
    ctx = JobContext(spark, odd, placed())
    source = ctx.dataset.with_tables(
        {"location": ctx.table("location").withColumn("door_code", lit("1"))}
    )
    ctx.delivery.write_table(
        "location", ctx.extract("location").withColumn(column, lit("1 Elm St"))
    )
    with pytest.raises(DeliveryError, match=f"LOCATION.{column}$") as exc_info:
        privacy.audit_delivery(spark, source, ctx.settings)
    assert "Elm" not in str(exc_info.value)
