"""End-to-end export tests: output layout, reruns, interruptions and invalid input."""

import dataclasses
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array

from cohort_courier import DeliveryError, SchemaError, SettingsError, examples
from cohort_courier.model import EVENT_TABLES
from cohort_courier.operators import quarantine
from cohort_courier.plans import cohorts, extracts, files, privacy, quality, submissions
from cohort_courier.plans.exporting import deliver_table, run_export
from cohort_courier.plans.run import JobContext
from cohort_courier.sources.delivery import Delivery, data_path
from cohort_courier.streaming import exports
from tests.support import (
    to_multiset,
    read_file_bytes,
    read_file_records,
    to_sorted_tuples,
)
from tests.warehouse import STORED_TABLES, make_df, make_edge_case_rows, write_warehouse

FOUR_TABLES = ("person", "visit_occurrence", "measurement", "observation")


class InterruptedDelivery(Delivery):
    def write_table(self, table, df):
        if table != "measurement":
            return super().write_table(table, df)
        super().write_table(table, df.limit(5))
        raise KeyboardInterrupt


def run_interrupted_export(ctx):
    with pytest.raises(KeyboardInterrupt):
        run_export(
            ctx.with_delivery(InterruptedDelivery(ctx.spark, ctx.delivery.folder))
        )


def with_statements(settings, **statements):
    return dataclasses.replace(
        settings.changed("tables", added=tuple(statements)), statements=statements
    )


def test_exports_full_submission_as_single_files(spark, tmp_path, placed):
    source_tables = {
        table: make_edge_case_rows(table)
        for table in (*STORED_TABLES, "device_exposure", "care_site")
    }
    settings = placed(examples.ALL_TABLES, single_files=True)
    report = to_sorted_tuples(
        submissions.export_submission(
            spark, write_warehouse(tmp_path / "in", **source_tables), settings
        )
    )

    delivery_dir = tmp_path / "delivery"
    written_paths = sorted(
        str(path.relative_to(delivery_dir))
        for path in delivery_dir.rglob("*")
        if path.is_file()
    )
    assert written_paths == [row[0] for row in report] and len(written_paths) == 17
    count_records = read_file_records(delivery_dir / "DATA_COUNTS.csv")
    declared_counts = {
        record["table_name"].lower(): int(record["row_count"])
        for record in count_records
    }
    assert tuple(declared_counts) == settings.tables.built_in
    assert all(
        declared_counts[table] == len(source_tables[table])
        for table in declared_counts.keys() & source_tables.keys()
    )
    for path, header, record_count, declared_count in report:
        assert read_file_bytes(delivery_dir / path).startswith(header.encode() + b"\n")
        assert record_count == len(read_file_records(delivery_dir / path))
        assert declared_count == (record_count if "/" in path else None)


@pytest.mark.parametrize("single_files", [False, True])
def test_rerun_overwrites_previous_output_and_preserves_unrelated_files(
    spark, odd, placed, tmp_path, single_files
):
    ctx = JobContext(
        spark, odd, placed(tables=("measurement",), single_files=single_files)
    )
    measurement_df = ctx.table("measurement")
    run_export(ctx.with_tables({"measurement": measurement_df.repartition(6)}))
    unrelated_paths = [
        tmp_path / "delivery/cover letter.txt",
        tmp_path / "delivery/DATAFILES/mine.csv",
    ]
    for path in unrelated_paths:
        path.write_text("stays")

    run_export(ctx.with_tables({"measurement": measurement_df.filter("person_id = 3")}))
    person_ids = [
        record["person_id"]
        for record in read_file_records(tmp_path / "delivery/DATAFILES/MEASUREMENT.csv")
    ]
    assert person_ids == ["3"] * sum(
        row["person_id"] == 3 for row in make_edge_case_rows("measurement")
    )
    assert ctx.delivery.declared_counts() == {"measurement": len(person_ids)}
    assert [path.read_text() for path in unrelated_paths] == ["stays", "stays"]


def test_rerun_fails_if_stale_files_would_remain(spark, odd, placed):
    run_export(JobContext(spark, odd, placed(tables=("person", "provider"))))
    ctx = JobContext(spark, odd, placed(tables=("person",)))
    with pytest.raises(DeliveryError, match="DATAFILES/PROVIDER.csv"):
        run_export(ctx)
    with pytest.raises(DeliveryError, match="MANIFEST.csv"):
        run_export(
            JobContext(
                spark, odd, placed(tables=("person", "provider"), manifest=False)
            )
        )
    assert (
        list(ctx.delivery.declared_counts())
        == ctx.delivery.tables()
        == ["person", "provider"]
    )


def test_amended_delivery_is_complete_only_when_all_tables_are_complete(
    spark, odd, placed
):
    ctx = JobContext(spark, odd, placed(tables=("person", "provider"), amend=True))
    run_export(ctx)
    with pytest.raises(KeyboardInterrupt):
        deliver_table(
            ctx.with_delivery(InterruptedDelivery(spark, ctx.delivery.folder)),
            "measurement",
        )
    extracts.extract_person(spark, odd, ctx.settings)
    with pytest.raises(DeliveryError, match="no complete delivery"):
        files.describe_delivery(spark, odd, ctx.settings)

    extracts.extract_measurement(spark, odd, ctx.settings)
    reconciled_df = files.describe_delivery(spark, odd, ctx.settings).filter(
        "record_count = declared_count"
    )
    expected = [
        (data_path(name), len(make_edge_case_rows(name)))
        for name in ("measurement", "person", "provider")
    ]
    assert to_sorted_tuples(reconciled_df.select("path", "record_count")) == expected


def test_export_rejects_stale_size_limited_files(spark, odd, placed):
    files.export_bounded_files(spark, odd, placed(), "person")
    with pytest.raises(DeliveryError, match="DATAFILES/PERSON,"):
        run_export(JobContext(spark, odd, placed(tables=("person",))))


def test_data_counts_rejects_incomplete_data_file(spark, odd, placed, tmp_path):
    (tmp_path / "delivery/DATAFILES/PERSON.csv").mkdir(parents=True)
    with pytest.raises(DeliveryError, match="PERSON.csv is unfinished"):
        extracts.data_counts(spark, odd, placed(tables=("person",)))


def test_completed_tables_are_reused_on_restart_but_not_on_next_export(
    spark, odd, placed, tmp_path
):
    ctx = JobContext(spark, odd, placed(tables=FOUR_TABLES, parallel_tables=1))
    run_export(ctx)
    run_interrupted_export(ctx)
    assert not ctx.delivery.is_complete()

    assert [table.reused for table in run_export(ctx).values()] == [
        True,
        True,
        False,
        False,
    ]
    actual_counts = {
        table: len(
            read_file_records(tmp_path / f"delivery/DATAFILES/{table.upper()}.csv")
        )
        for table in FOUR_TABLES
    }
    assert (
        actual_counts
        == ctx.delivery.declared_counts()
        == {table: len(make_edge_case_rows(table)) for table in FOUR_TABLES}
    )
    assert not any(table.reused for table in run_export(ctx).values())


@pytest.mark.parametrize("change", ["settings", "source", "file", "caller's rows"])
def test_restart_rewrites_completed_table_after_any_change(
    spark, placed, tmp_path, change
):
    warehouse = write_warehouse(tmp_path / "in", person=make_edge_case_rows("person"))
    settings = placed(tables=("person", "measurement"), parallel_tables=1)
    run_interrupted_export(JobContext(spark, warehouse, settings))

    if change == "source":
        write_warehouse(tmp_path / "in", person=make_edge_case_rows("person")[1:])
    if change == "file":
        (tmp_path / "delivery/DATAFILES/PERSON.csv/part-99999.csv").write_text('"1"\n')
    ctx = JobContext(
        spark,
        warehouse,
        (
            settings.changed("output", quoting="doubled")
            if change == "settings"
            else settings
        ),
    )
    if change == "caller's rows":
        ctx = ctx.with_tables({"person": ctx.table("person").limit(1)})
    assert not run_export(ctx)["person"].reused


@pytest.mark.parametrize(
    ("sql", "error"),
    [
        ("SELECT nothing FROM note", AnalysisException),
        ("SELECT * FROM measurement", AnalysisException),
        ("SELECT array(note_id) AS ids FROM note", SchemaError),
    ],
    ids=["unknown column", "table that is not listed", "nested column"],
)
def test_invalid_custom_sql_fails_before_writing_output(
    spark, odd, placed, tmp_path, sql, error
):
    with pytest.raises(error):
        run_export(
            JobContext(
                spark, odd, with_statements(placed(tables=("person",)), note=sql)
            )
        )
    assert not (tmp_path / "delivery").exists()
    assert not spark.catalog.tableExists("note")


def test_custom_sql_reads_earlier_sources_and_preserves_existing_temp_views(
    spark, odd, placed, tmp_path
):
    sql = """
        WITH streets AS (SELECT count(address_1) AS streets FROM patient_location) -- the stored name works too
        SELECT count(*) AS notes, (SELECT streets FROM streets) AS streets, :remark AS remark, NULL AS nothing
        FROM note;
    """
    settings = with_statements(placed(tables=("location",)), note=sql)
    settings = dataclasses.replace(settings, parameters={"remark": "'; --"})
    spark.range(3).createTempView("note")
    try:
        report_df = files.verify_delivery(spark, odd, settings)
        assert spark.table("note").count() == 3
    finally:
        spark.catalog.dropTempView("note")
    note_count = len(make_edge_case_rows("note"))
    street_count = sum(
        row["address_1"] is not None for row in make_edge_case_rows("location")
    )
    expected_record = {
        "notes": str(note_count),
        "streets": str(street_count),
        "remark": "'; --",
        "nothing": "",
    }
    assert read_file_records(tmp_path / "delivery/DATAFILES/NOTE.csv") == [
        expected_record
    ]
    assert to_sorted_tuples(report_df)[1] == ("NOTE", note_count, 1, 1, True)


def test_exports_only_schema_compatible_tables(spark, odd, placed):
    ctx = JobContext(
        spark, odd, placed(tables=("person", "measurement", "observation"))
    )
    drifted_tables = {
        "measurement": ctx.table("measurement").drop("range_low"),
        "observation": ctx.table("observation").withColumn(
            "value_as_string", array("value_as_string")
        ),
    }
    assert to_sorted_tuples(
        submissions.export_compatible_tables(
            spark, ctx.dataset.with_tables(drifted_tables), ctx.settings
        )
    ) == [
        ("MEASUREMENT", "missing_column", "range_low", None),
        ("OBSERVATION", "unsupported_type", "value_as_string", None),
        ("PERSON", "exported", None, len(make_edge_case_rows("person"))),
    ]
    assert ctx.delivery.tables() == ["person"]


def test_excludes_events_after_update_date(spark, odd, placed, tmp_path):
    report_df = submissions.export_to_update_date(
        spark, odd, placed(tables=("person", "measurement"))
    )
    event_dates = [
        row["measurement_date"] for row in make_edge_case_rows("measurement")
    ]
    cutoff = date(2024, 3, 1)
    expected_dates = sorted(day for day in event_dates if day <= cutoff)
    assert to_sorted_tuples(report_df) == [
        (
            "MEASUREMENT",
            cutoff,
            len(expected_dates),
            len(event_dates) - len(expected_dates),
            cutoff,
        )
    ]
    records = read_file_records(tmp_path / "delivery/DATAFILES/MEASUREMENT.csv")
    assert (
        sorted(
            datetime.fromisoformat(record["measurement_date"]).date()
            for record in records
        )
        == expected_dates
    )
    assert (
        read_file_records(tmp_path / "delivery/MANIFEST.csv")[0]["UPDATE_DATE"]
        == "2024-03-01"
    )
    assert read_file_records(tmp_path / "delivery/DATA_COUNTS.csv")[1][
        "row_count"
    ] == str(len(expected_dates))


def test_update_date_cutoff_applies_to_all_dated_tables(spark, placed, tmp_path):
    date_columns = {
        "device_exposure": "device_exposure_start_date",
        "drug_era": "drug_era_start_date",
        "note": "note_date",
    }
    warehouse = write_warehouse(
        tmp_path / "in",
        **{
            table: make_edge_case_rows(table)
            for table in (*date_columns, *EVENT_TABLES)
        },
    )
    settings = placed(
        tables=("device_exposure", "drug_era", "death", "observation_period")
    )
    settings = with_statements(
        settings.changed("tables", derived=("death", "observation_period")),
        note="FROM note",
    )
    report = {
        row[0].lower(): row[2:]
        for row in to_sorted_tuples(
            submissions.export_to_update_date(spark, warehouse, settings)
        )
    }
    for table, column in date_columns.items():
        excluded_count = sum(
            (row[column] or date.min) > date(2024, 3, 1)
            for row in make_edge_case_rows(table)
        )
        assert excluded_count and report[table] == (
            len(make_edge_case_rows(table)) - excluded_count,
            excluded_count,
            date(2024, 3, 1),
        )
    assert report["death"][2] <= date(2024, 3, 1)
    periods = read_file_records(tmp_path / "delivery/DATAFILES/OBSERVATION_PERIOD.csv")
    assert (
        max(period["observation_period_end_date"] for period in periods)
        == "2024-03-01 00:00:00"
    )


@pytest.mark.parametrize(
    "export", [cohorts.export_cohort_cases_only, submissions.export_date_shifted]
)
def test_validation_and_single_file_jobs_do_not_modify_completed_submission(
    spark, odd, placed, tmp_path, export
):
    settings = placed(examples.DATE_SHIFT, tables=("person", "visit_occurrence"))
    export(spark, odd, settings)
    original_bytes = read_file_bytes(tmp_path / "delivery")
    validation_jobs = (files.verify_delivery, privacy.deidentification_audit)
    single_file_jobs = (
        extracts.data_counts,
        extracts.manifest,
        extracts.manifest_text,
        exports.stream_export_measurement,
    )
    for job in validation_jobs + single_file_jobs:
        with pytest.raises(DeliveryError, match="holds a"):
            job(spark, odd, settings.changed("output", amend=job in validation_jobs))
        assert read_file_bytes(tmp_path / "delivery") == original_bytes


def test_trial_submission_without_manifest_is_protected_from_overwrite(
    spark, odd, placed
):
    settings = placed(examples.TRIAL, tables=("person",))
    cohorts.sample_trial_submission(spark, odd, settings)
    with pytest.raises(DeliveryError, match="counts of person would change"):
        extracts.data_counts(spark, odd, settings)
    with pytest.raises(DeliveryError, match="recheck_delivery"):
        files.verify_delivery(spark, odd, settings)


def test_reports_use_configured_tables_and_quoting(spark, odd, placed):
    settings = placed(tables=("drug_exposure", "location", "death"))
    assert set(
        to_multiset(
            quality.check_duplicate_ids(spark, odd, settings).select("table_name")
        )
    ) == {("DRUG_EXPOSURE",)}
    lot_numbers = [
        row["lot_number"]
        for row in make_edge_case_rows("drug_exposure")
        if row["lot_number"] is not None
    ]
    losses_df = files.format_loss_report(
        spark, odd, settings.changed("output", quoting="doubled")
    )
    expected_trimmed_counts = {(table.upper(), 0) for table in settings.tables.built_in}
    assert (
        set(to_multiset(losses_df.select("table_name", "trimmed_count")))
        == expected_trimmed_counts
    )
    assert (
        "DRUG_EXPOSURE",
        "lot_number",
        len(lot_numbers),
        lot_numbers.count(""),
        0,
        0,
    ) in to_multiset(losses_df)


def test_quarantined_rows_are_stored_unchanged_in_site_folder(
    spark, odd, placed, tmp_path
):
    submissions.export_with_quarantine(spark, odd, placed())
    exported_ids = [
        int(record["measurement_id"])
        for record in read_file_records(tmp_path / "delivery/DATAFILES/MEASUREMENT.csv")
    ]
    quarantined_rows = to_multiset(
        spark.read.parquet(f"{tmp_path}/site/quarantine/measurement.parquet").drop(
            "status"
        )
    )
    source_rows = to_multiset(spark.read.parquet(f"{odd}/measurement.parquet"))
    assert quarantined_rows <= source_rows and len(exported_ids) == len(
        set(exported_ids)
    )
    assert Counter(
        row[0] for row in (source_rows - quarantined_rows).elements()
    ) == Counter(exported_ids)


def test_quarantines_every_duplicate_when_copies_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "_COPIES_PER_BLOCK", 4)
    records = [
        (count, 1, date(2020, 1, 1)) for count in range(1, 12) for _ in range(count)
    ]
    measurement_df = make_df(
        spark, "measurement", "measurement_id person_id measurement_date", *records
    )
    person_df = make_df(spark, "person", "person_id", (1,))
    valid_df, quarantined_df = quarantine.triage(
        measurement_df, EVENT_TABLES["measurement"], person_df, date.max
    )
    assert to_multiset(valid_df.select("measurement_id", "status")) == {
        (count, "exported"): 1 for count in range(1, 12)
    }
    assert to_multiset(quarantined_df.select("measurement_id", "status")) == {
        (count, "repeat"): count - 1 for count in range(2, 12)
    }


def test_existing_delivery_can_be_rechecked_and_loaded(spark, odd, placed, tmp_path):
    settings = placed(tables=("person",), single_files=True)
    person_count = len(make_edge_case_rows("person"))
    extracts.extract_person(spark, odd, settings)
    assert to_sorted_tuples(files.recheck_delivery(spark, odd, settings)) == [
        ("PERSON", person_count, person_count, person_count, True)
    ]
    # Append a synthetic truncated record.
    with open(tmp_path / "delivery/DATAFILES/PERSON.csv", "a") as file:
        file.write('"99"|"8507"\n')
    assert to_sorted_tuples(files.recheck_delivery(spark, odd, settings)) == [
        ("PERSON", person_count, person_count, person_count + 1, False)
    ]
    assert to_sorted_tuples(
        files.find_mismatched_ids(spark, odd, settings, "person")
    ) == [(99, 0, 1, "extra")]
    status_df = files.load_table(spark, None, settings, "person").select("status")
    assert to_multiset(status_df) == {
        ("loaded",): person_count,
        ("wrong_field_count",): 1,
    }


def test_rejects_site_folder_inside_delivery_folder(spark, odd, placed, tmp_path):
    with pytest.raises(SettingsError, match="outside"):
        JobContext(spark, odd, placed(site_folder=f"file:{tmp_path}/delivery/site/"))
