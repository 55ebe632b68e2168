"""Tests for file concatenation, copying and checksums. The random file contents are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohort_courier import DeliveryError, examples
from cohort_courier.functions.crc32c import advance, crc32c
from cohort_courier.plans import files, publishing, submissions
from cohort_courier.sources import transfer
from cohort_courier.sources.delivery import Delivery
from cohort_courier.sources.storage import Storage
from tests.support import (
    to_multiset,
    read_file_bytes,
    read_file_records,
    to_sorted_tuples,
)
from tests.warehouse import rows_to_dicts, make_edge_case_rows, write_warehouse


def reference_crc32c(data: bytes) -> str:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return f"{crc ^ 0xFFFFFFFF:08x}"


def test_crc32c_matches_published_test_vectors():
    vectors = {
        b"": 0,
        b"123456789": 0xE3069283,
        bytes(32): 0x8A9136AA,
        b"\xff" * 32: 0x62A8AB43,
    }
    assert {data: crc32c(data) for data in vectors} == vectors


@settings(deadline=None, database=None)
@given(st.binary(max_size=300), st.binary(max_size=300))
def test_combined_block_crcs_match_crc_of_concatenation(first, second):
    assert (
        f"{advance(crc32c(first), len(second)) ^ crc32c(second):08x}"
        == reference_crc32c(first + second)
    )


@pytest.fixture
def pieces(tmp_path):
    """Create 1,100 part files in a directory whose name contains special characters.

    Some files are empty, and one is large enough to span multiple byte ranges.
    """
    rng = random.Random(1)
    folder = tmp_path / "50% of the pieces"
    folder.mkdir()
    for i in range(1100):
        (folder / f"part-{i:05d}.csv").write_bytes(
            rng.randbytes(2_200_000 if i == 7 else i % 9)
        )
    (folder / "_SUCCESS").write_text("no piece")
    return folder


@pytest.mark.parametrize("way", ["at offsets", "by the file system", "as pieces"])
def test_copies_part_files_in_name_order_with_combined_crc(
    spark, tmp_path, pieces, monkeypatch, way
):
    monkeypatch.setattr(transfer, "RANGE_BYTES", 1_200_000)
    if way == "by the file system":
        monkeypatch.setattr(Storage, "is_mounted", lambda *_: False)
    target = tmp_path / "out/WHOLE.csv"
    expected_bytes = read_file_bytes(pieces)
    checksums = transfer.copy_files(
        spark,
        {str(pieces): str(target)},
        single_files=way != "as pieces",
        with_crc=True,
    )
    assert read_file_bytes(target) == expected_bytes
    assert target.is_dir() == (way == "as pieces")
    assert list(target.parent.iterdir()) == [target]
    scans = transfer.scan_files(spark, [str(target)])
    assert (
        checksums[str(pieces)]
        == scans[str(target)].checksum
        == (len(expected_bytes), f"{crc32c(expected_bytes):08x}")
    )


def test_rejects_file_system_without_concat_support(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Storage, "is_mounted", lambda *_: False)
    monkeypatch.setattr(Storage, "can_concatenate", lambda *_: False)
    with pytest.raises(DeliveryError, match="cannot join"):
        Delivery(spark, str(tmp_path), single_files=True).write_table(
            "person", spark.range(1)
        )


@pytest.mark.parametrize("mounted", [True, False])
def test_write_text_overwrites_files_but_not_directories(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(Storage, "is_mounted", lambda *_: mounted)
    storage = Storage(spark)
    for text in ("first", "sécond"):
        storage.write_text(f"{tmp_path}/folder/note", text)
    with pytest.raises(IsADirectoryError):
        storage.write_text(f"{tmp_path}/folder", "")
    assert storage.read_text(f"{tmp_path}/folder/note") == "sécond"


def test_compose_report_matches_file_on_disk(spark, odd, placed, tmp_path):
    report_df = files.compose_measurement_file(spark, odd, placed())
    (path,) = (tmp_path / "delivery/DATAFILES").iterdir()
    ids = sorted(row["measurement_id"] for row in make_edge_case_rows("measurement"))
    assert (
        sorted(int(record["measurement_id"]) for record in read_file_records(path))
        == ids
    )
    header = path.read_text().partition("\n")[0]
    expected = (
        "DATAFILES/MEASUREMENT.csv",
        header,
        1,
        len(ids),
        len(set(ids)),
        ids[0],
        ids[-1],
        path.stat().st_size,
    )
    assert to_sorted_tuples(report_df) == [expected]


@pytest.mark.parametrize(
    ("count", "limit"), [(0, 5), (1, 5), (300, 7), (300, 100), (300, 299)]
)
def test_bounded_files_contain_each_row_once_in_id_order(
    spark, tmp_path, placed, count, limit
):
    ids = [50 if i % 3 == 0 else i * 37 % 211 for i in range(count)]
    warehouse = write_warehouse(
        tmp_path / "in", measurement=rows_to_dicts("measurement_id", *zip(ids))
    )
    index = to_sorted_tuples(
        files.export_bounded_files(spark, warehouse, placed(max_records=limit))
    )

    records_per_file = [
        read_file_records(tmp_path / "delivery" / path) for _, path, *_ in index
    ]
    ids_per_file = [
        [int(record["measurement_id"]) for record in records]
        for records in records_per_file
    ]
    assert sum(ids_per_file, []) == sorted(ids)
    expected = [
        (i, len(file_ids), file_ids[0], file_ids[-1], count)
        for i, file_ids in enumerate(ids_per_file, start=1)
    ]
    assert [row[:1] + row[2:] for row in index] == expected
    assert all(len(file_ids) <= limit for file_ids in ids_per_file) and len(
        ids_per_file
    ) <= 2 * -(-count // limit)
    index_records = read_file_records(
        tmp_path / "delivery/DATAFILES/MEASUREMENT/_INDEX.csv"
    )
    assert [record["path"] for record in index_records] == [row[1] for row in index]


@pytest.mark.parametrize("quoting", ["backslash", "doubled"])
@pytest.mark.parametrize(("single_files", "keep"), [(True, False), (False, True)])
def test_published_files_match_reported_size_and_crc(
    spark, odd, placed, tmp_path, monkeypatch, single_files, keep, quoting
):
    monkeypatch.setattr(transfer, "RANGE_BYTES", 9000)
    monkeypatch.setattr(transfer, "_BLOCK_BYTES", 50)
    (tmp_path / "staging").mkdir()
    (tmp_path / "staging/unrelated").write_text("stays")
    site = placed(
        tables=("person", "observation"), single_files=single_files, quoting=quoting
    )
    site = site.changed("staging", folder=f"{tmp_path}/staging", keep=keep)
    report = to_sorted_tuples(publishing.publish_with_checksums(spark, odd, site))

    paths = [
        "DATAFILES/OBSERVATION.csv",
        "DATAFILES/PERSON.csv",
        "DATA_COUNTS.csv",
        "MANIFEST.csv",
    ]
    contents = [read_file_bytes(tmp_path / "delivery" / path) for path in paths]
    record_counts = [
        len(make_edge_case_rows("observation")),
        len(make_edge_case_rows("person")),
        2,
        1,
    ]
    for row, path, count, content in zip(
        report, paths, record_counts, contents, strict=True
    ):
        assert row == (path, count, len(content), reference_crc32c(content), True)
    assert len(list((tmp_path / "staging").iterdir())) == 1 + keep
    assert (tmp_path / "staging/unrelated").exists()


@pytest.mark.parametrize("single_files", [True, False])
def test_publish_staged_is_idempotent(spark, odd, placed, tmp_path, single_files):
    site = placed(tables=("person",), single_files=single_files).changed(
        "staging", folder=f"{tmp_path}/staged"
    )
    with pytest.raises(DeliveryError, match="no complete export"):
        publishing.publish_staged(spark, None, site)
    submissions.export_submission(
        spark, odd, placed(tables=("person",), folder=site.staging.folder)
    )
    for _ in range(2):
        assert to_multiset(
            publishing.publish_staged(spark, None, site).select("matches")
        ) == {(True,): 3}
    assert read_file_bytes(tmp_path / "delivery") == read_file_bytes(
        tmp_path / "staged"
    )


def test_checksum_mismatch_fails_unless_verification_is_disabled(
    spark, odd, placed, tmp_path, monkeypatch
):
    original_copy_files = transfer.copy_files

    def copy_and_corrupt(*args):
        checksums = original_copy_files(*args)
        path = tmp_path / "delivery/DATAFILES/PERSON.csv"
        path.write_bytes(path.read_bytes().replace(b"person_id", b"Person_id"))
        return checksums

    monkeypatch.setattr(transfer, "copy_files", copy_and_corrupt)
    site = placed(examples.SINGLE_FILES, tables=("person",))
    with pytest.raises(DeliveryError, match="mismatch in DATAFILES/PERSON.csv"):
        publishing.publish_with_checksums(spark, odd, site)
    assert not Delivery(spark, site.output.folder).is_complete()

    unverified_df = publishing.publish_with_checksums(
        spark, odd, site.changed("staging", verify_checksums=False)
    )
    assert set(to_sorted_tuples(unverified_df.select("crc32c", "matches"))) == {
        (None, None)
    }


def test_republishing_part_files_succeeds_unless_stale_parts_would_remain(
    spark, odd, empty, placed, tmp_path
):
    site = placed(tables=("person", "observation"))
    assert (
        to_sorted_tuples(publishing.publish_with_checksums(spark, empty, site))[0][1]
        == 0
    )
    first, second = (
        to_sorted_tuples(publishing.publish_with_checksums(spark, odd, site))
        for _ in range(2)
    )
    assert first == second and first[0][1] == len(make_edge_case_rows("observation"))
    published_bytes = read_file_bytes(tmp_path / "delivery")
    with pytest.raises(DeliveryError, match="pieces that would stay"):
        publishing.publish_with_checksums(spark, empty, site)
    assert read_file_bytes(tmp_path / "delivery") == published_bytes


def test_publish_rejects_target_with_part_files_from_previous_delivery(
    spark, odd, placed
):
    site = placed(tables=("person",))
    Delivery(spark, site.output.folder).write_table("person", spark.range(3))
    with pytest.raises(DeliveryError, match="new folder"):
        publishing.publish_with_checksums(spark, odd, site)
    with pytest.raises(DeliveryError, match="holds pieces"):
        publishing.publish_with_checksums(
            spark, odd, site.changed("output", single_files=True)
        )


def test_corrupt_concatenated_file_is_not_renamed_to_final_path(
    spark, tmp_path, monkeypatch
):
    original_file_ranges = transfer._file_ranges

    def corrupt_then_get_ranges(*args):
        with open(tmp_path / "DATAFILES/.IDS.csv.draft", "r+b") as temp_file:
            temp_file.write(bytes(8))
        return original_file_ranges(*args)

    monkeypatch.setattr(transfer, "_file_ranges", corrupt_then_get_ranges)
    with pytest.raises(DeliveryError, match="differs from its pieces"):
        Delivery(spark, str(tmp_path), single_files=True).write_table(
            "ids", spark.range(100)
        )
    assert not (tmp_path / "DATAFILES/IDS.csv").exists()
