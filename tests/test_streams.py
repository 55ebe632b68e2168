"""Streaming tests: multiple micro-batches, failure before the checkpoint commit, and recovery."""

import pytest

from cohort_courier import DeliveryError
from cohort_courier.model import EVENT_TABLES
from cohort_courier.plans import extracts
from cohort_courier.sources.delivery import Delivery
from cohort_courier.streaming import cohorts, exports, feed
from tests.support import (
    assert_agrees_with_sql,
    to_multiset,
    read_file_records,
    query_duckdb,
)
from tests.warehouse import append_file, rows_to_dicts, make_edge_case_rows


def stop_after_absorbing(run, name, rows, absorb, *mode):
    """Fail after a micro-batch is written but before Spark commits it, so it is replayed on restart."""

    def write_batch_then_fail(batch_df, batch_id):
        absorb(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    feed.follow(run, name, rows, write_batch_then_fail, *mode)


@pytest.mark.parametrize(
    ("module", "job", "streamed"),
    [
        (exports, exports.stream_export_measurement, ["measurement"]),
        (exports, exports.stream_data_counts, EVENT_TABLES),
        (cohorts, cohorts.stream_cohort, ["control_map"]),
        (cohorts, cohorts.stream_cohort_subset, ["observation"]),
    ],
    ids=["export", "counts", "cohort", "subset"],
)
def test_output_is_exactly_once_across_restarts(
    spark, tmp_path, placed, monkeypatch, module, job, streamed
):
    warehouse = tmp_path / "in"
    settings = placed().changed("stream", files_per_batch=1).changed("buckets", count=3)

    def append_batch(batch_index):
        for table in streamed:
            append_file(warehouse, table, make_edge_case_rows(table)[batch_index::4])

    if "control_map" not in streamed:
        append_file(warehouse, "control_map", make_edge_case_rows("control_map"))
    append_batch(0)
    assert_agrees_with_sql(job, job(spark, str(warehouse), settings), str(warehouse))

    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(module, "follow", stop_after_absorbing)
        job(spark, str(warehouse), settings)

    append_batch(2)
    append_batch(3)
    assert_agrees_with_sql(job, job(spark, str(warehouse), settings), str(warehouse))
    assert not spark.streams.active


def test_micro_batches_form_one_csv_with_single_header(spark, tmp_path, placed):
    rows = make_edge_case_rows("measurement")
    for batch in (rows[:50], [], rows[50:]):
        append_file(tmp_path / "in", "measurement", batch)
    exports.stream_export_measurement(
        spark, f"{tmp_path}/in", placed().changed("stream", files_per_batch=1)
    )
    records = read_file_records(tmp_path / "delivery/DATAFILES/MEASUREMENT.csv")
    assert sorted(int(record["measurement_id"]) for record in records) == sorted(
        row["measurement_id"] for row in rows
    )


def test_streams_added_table_with_its_own_schema(spark, odd, placed):
    members_sql = "SELECT unnest([case_person_id, control_person_id]) FROM control_map"
    expected = query_duckdb(
        odd, f"SELECT DISTINCT * FROM note WHERE person_id IN ({members_sql})"
    )
    assert to_multiset(
        cohorts.stream_subset(spark, odd, placed(), "note")
    ) == to_multiset(expected)


def test_stream_rejects_appending_to_batch_export(spark, odd, placed):
    extracts.extract_measurement(spark, odd, placed())
    with pytest.raises(DeliveryError, match="did not write"):
        exports.stream_export_measurement(spark, odd, placed())


def test_late_match_rewrites_one_cohort_file_with_default_settings(
    spark, tmp_path, placed
):
    def stream_pairs_and_list_files(*pairs):
        append_file(
            tmp_path / "in",
            "control_map",
            rows_to_dicts("case_person_id control_person_id", *pairs),
        )
        members_df = cohorts.stream_cohort(spark, f"{tmp_path}/in", placed())
        assert_agrees_with_sql(cohorts.stream_cohort, members_df, f"{tmp_path}/in")
        return set((tmp_path / "site/streamed").rglob("part-*"))

    files_before = stream_pairs_and_list_files(
        *((case_id, case_id + 1) for case_id in range(0, 400, 2))
    )
    files_after = stream_pairs_and_list_files((101, 7))
    assert len(files_before) >= 32 and len(files_before - files_after) == 1


def test_streaming_append_invalidates_declared_counts(spark, tmp_path, placed):
    settings = placed(tables=("measurement",))
    rows = make_edge_case_rows("measurement")
    for batch, expected_total in ((rows[:50], 50), (rows[50:], len(rows))):
        append_file(tmp_path / "in", "measurement", batch)
        exports.stream_export_measurement(spark, f"{tmp_path}/in", settings)
        assert not Delivery(spark, settings.output.folder).is_complete()
        assert to_multiset(extracts.data_counts(spark, f"{tmp_path}/in", settings)) == {
            ("MEASUREMENT", expected_total): 1
        }
