"""Tests for incremental, in-place table updates, including reruns and interrupted updates."""

import itertools
import random
from datetime import date, datetime

import pytest

from cohort_courier import CourierError, SchemaError
from cohort_courier.plans import extracts, upkeep
from cohort_courier.settings import Buckets
from cohort_courier.sources import bucketed
from cohort_courier.sources.bucketed import BucketedTable
from cohort_courier.sources.workspace import create_small_df
from tests.support import to_multiset, get_physical_plan, query_duckdb, to_sorted_tuples
from tests.warehouse import rows_to_dicts, make_edge_case_rows, write_warehouse

EXPECTED_UPSERT_SQL = """
    SELECT measurement_id, person_id, measurement_concept_id, measurement_date, measurement_datetime, value_as_number
    FROM measurement
    QUALIFY row_number() OVER (
        PARTITION BY measurement_id
        ORDER BY measurement_datetime DESC NULLS LAST, value_as_number DESC NULLS LAST, measurement_date DESC,
                 measurement_concept_id DESC, person_id DESC) = 1"""


@pytest.fixture
def site(placed):
    return placed().changed("buckets", count=4)


@pytest.fixture
def merge(spark, site, tmp_path_factory):
    def merge_rows(rows):
        batch_dir = write_warehouse(tmp_path_factory.mktemp("load"), measurement=rows)
        return upkeep.merge_measurements(spark, batch_dir, site)

    return merge_rows


def values(*pairs):
    return rows_to_dicts("measurement_id value_as_number", *pairs)


@pytest.mark.parametrize(("seed", "broadcasts"), [(1, "10MB"), (2, "10MB"), (3, "-1")])
def test_upsert_is_idempotent_and_independent_of_batching_and_order(
    merge, odd, configure, seed, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    rows = make_edge_case_rows("measurement")
    random.Random(seed).shuffle(rows)
    for batch in (rows[:90], rows[90:], [], rows[:90]):
        merged_df = merge(batch)
    expected = query_duckdb(odd, EXPECTED_UPSERT_SQL)
    assert to_multiset(merged_df.select(expected.column_names)) == to_multiset(expected)


def test_upsert_rewrites_only_affected_partitions(merge, tmp_path):
    merge(values(*((key, 1.0) for key in range(8))))
    files_before = set((tmp_path / "site").rglob("part-*"))
    merge(values((2, 5.0)))
    changed_files = files_before ^ set((tmp_path / "site").rglob("part-*"))
    assert {path.parents[1].name for path in changed_files} == {"bucket=1"}


@pytest.mark.parametrize("broadcasts", ["10MB", "-1"])
def test_upsert_rejects_null_ids_regardless_of_broadcast_threshold(
    merge, configure, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})
    merge(values((1, 1.0)))
    with pytest.raises(SchemaError, match="without a measurement_id"):
        merge(values((2, 1.0), (None, 1.0), (None, 2.0)))
    assert to_sorted_tuples(merge([]).select("measurement_id")) == [(1,)]


def test_upsert_rewrites_files_only_for_updated_rows_by_default(
    spark, sample, placed, tmp_path
):
    def upsert_and_get_rewrite_ratio(*rows):
        files_before = set((tmp_path / "site").rglob("part-*"))
        upkeep.merge_measurements(
            spark, write_warehouse(tmp_path / "load", measurement=list(rows)), placed()
        )
        return len(files_before - set((tmp_path / "site").rglob("part-*"))) / len(
            files_before
        )

    (row,) = (
        upkeep.merge_measurements(spark, sample, placed())
        .limit(1)
        .toArrow()
        .to_pylist()
    )
    assert (
        upsert_and_get_rewrite_ratio(
            row, row | {"measurement_id": -1}, row | {"measurement_id": 2**60}
        )
        == 0
    )
    assert (
        0
        < upsert_and_get_rewrite_ratio(
            row | {"measurement_datetime": datetime(2200, 1, 1)}
        )
        < 0.15
    )


def test_refresh_rewrites_files_only_for_removed_members_by_default(
    spark, sample, placed, tmp_path
):
    def refresh_and_list_files(members):
        upkeep.refresh_subset(
            spark,
            sample,
            placed(),
            "visit_occurrence",
            create_small_df(spark, members, "person_id long"),
        )
        return set((tmp_path / "site/standing_subset").rglob("part-*"))

    added, removed, *others = sorted(
        to_multiset(query_duckdb(sample, "SELECT person_id FROM visit_occurrence"))
    )
    first, second, third = map(
        refresh_and_list_files,
        ([removed, *others], [added, removed, *others], [added, *others]),
    )
    assert first < second and 0 < len(second - third) / len(second) < 0.15


@pytest.mark.parametrize("steps_done", range(3))
def test_interrupted_upsert_is_atomic_and_retryable(merge, monkeypatch, steps_done):
    def upsert_and_collect(*pairs):
        return to_sorted_tuples(
            merge(values(*pairs)).select("measurement_id", "value_as_number")
        )

    before = [(2, 1.0), (3, 1.0), (4, 1.0)]
    after = [(2, 5.0), (3, 1.0), (4, 5.0), (6, 5.0)]
    batch = [(2, 5.0), (4, 5.0), (6, 5.0)]
    upsert_and_collect(*before)
    original_record = BucketedTable._record
    step_counter = itertools.count()

    def record_or_interrupt(table, **buckets):
        if next(step_counter) == steps_done:
            raise KeyboardInterrupt
        original_record(table, **buckets)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BucketedTable, "_record", record_or_interrupt)
        upsert_and_collect(*batch)
    assert upsert_and_collect() == (after if steps_done == 2 else before)
    assert upsert_and_collect(*batch) == after


def test_bucketed_table_rejects_schema_mismatch_and_missing_state_file(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "'kept' AS remark")
    BucketedTable(spark, f"{tmp_path}/own", df.schema, "id", Buckets())
    with pytest.raises(SchemaError, match="differ in remark"):
        BucketedTable(
            spark, f"{tmp_path}/own", df.drop("remark").schema, "id", Buckets()
        )
    df.write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(CourierError, match="no _state.json"):
        BucketedTable(spark, f"{tmp_path}/foreign", df.schema, "id", Buckets())


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    df = spark.range(3)
    table = BucketedTable(spark, str(tmp_path), df.schema, "id", Buckets())
    df.write.parquet(
        f"{tmp_path}/_temporary/0/task_200001010000_0001_m_000000/bucket=0/side=0"
    )
    table.update(df)
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_compacts_small_files_after_repeated_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "_SPARE_FILES_PER_BUCKET", 7)
    table = BucketedTable(
        spark, str(tmp_path), spark.range(0).schema, "id", Buckets(count=1)
    )
    file_counts = []
    for i in range(5):
        table.update(spark.range(i, i + 1))
        file_counts.append(
            len(to_multiset(table.read().selectExpr("input_file_name()")))
        )
    assert to_sorted_tuples(table.read()) == [(i,) for i in range(5)]
    assert file_counts == [1, 2, 3, 4, 1]


def test_last_bucket_splits_as_ids_grow_and_lookup_pushes_down_range_filters(
    spark, tmp_path
):
    table = BucketedTable(
        spark, str(tmp_path), spark.range(0).schema, "id", Buckets(count=2, max_rows=50)
    )
    for start in range(0, 600, 120):
        table.update(spark.range(start, start + 120))
    row_counts = table.buckets_of(table.read())
    assert (
        to_sorted_tuples(table.read()) == [(i,) for i in range(600)]
        and max(row_counts.values()) < 100
    )
    assert row_counts == {bucket: table.read([bucket]).count() for bucket in row_counts}
    candidates_df = table.near(create_small_df(spark, [(3,), (5,), (590,)], "id long"))
    assert to_sorted_tuples(candidates_df) == [
        (3,),
        (4,),
        (5,),
        (590,),
    ] and "GreaterThanOrEqual(id,590)" in get_physical_plan(candidates_df)


@pytest.fixture
def refresh(spark, site, tmp_path):
    """Return a function that refreshes the subset for the given person IDs. Person n has n identical visits."""
    duplicate_rows = [
        (person_id, person_id) for person_id in range(8) for _ in range(person_id)
    ]
    visits = rows_to_dicts("visit_occurrence_id person_id", *duplicate_rows)
    warehouse = write_warehouse(tmp_path / "in", visit_occurrence=visits)

    def run_refresh(*person_ids):
        members_df = create_small_df(spark, zip(person_ids), "person_id long")
        return to_sorted_tuples(
            upkeep.refresh_subset(
                spark, warehouse, site, "visit_occurrence", members_df
            )
        )

    return run_refresh


def test_incremental_refresh_matches_full_rebuild(spark, refresh, tmp_path):
    assert refresh(0, 2, 3, 4) == [
        (0, "joined", 0, 0),
        (2, "joined", 0, 2),
        (3, "joined", 0, 3),
        (4, "joined", 0, 4),
    ]
    assert refresh(3, 7) == [
        (0, "left", 0, 0),
        (2, "left", 2, 0),
        (3, "stayed", 3, 3),
        (4, "left", 4, 0),
        (7, "joined", 0, 7),
    ]
    files = set((tmp_path / "site/standing_subset").rglob("part-*"))
    assert to_multiset(spark.read.parquet(*map(str, files)).select("person_id")) == {
        (3,): 3,
        (7,): 7,
    }
    assert refresh(3, 7) == [(3, "stayed", 3, 3), (7, "stayed", 7, 7)]
    assert set((tmp_path / "site/standing_subset").rglob("part-*")) == files


def test_interrupted_refresh_leaves_no_duplicate_or_orphaned_rows(refresh, monkeypatch):
    refresh(1)

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(upkeep, "store", interrupt)
        refresh(2, 3)
    assert {person_id: row_count for person_id, _, _, row_count in refresh(1, 2)} == {
        1: 1,
        2: 2,
        3: 0,
    }


def test_detects_changes_since_last_delivery(spark, placed, tmp_path):
    def write_snapshot(name, *rows):
        columns = "drug_exposure_id lot_number sig drug_exposure_end_date"
        return write_warehouse(
            tmp_path / name, drug_exposure=rows_to_dicts(columns, *rows)
        )

    day = date(2020, 1, 1)
    old = write_snapshot(
        "old",
        (1, " a", "x", None),
        (2, "b", "x", None),
        (3, "c", "x", day),
        (4, "d", "x", day),
    )
    extracts.extract_drug_exposure(spark, old, placed())
    unchanged = [(1, "a", "withheld anyway", None)] * 2
    new = write_snapshot(
        "new",
        *unchanged,
        (2, "b", "x", day),
        (4, "d", "x", day),
        (4, "e", "x", day),
        (5, "", "x", None),
    )
    changes_df = upkeep.changes_since_delivery(spark, new, placed(), "drug_exposure")
    assert to_sorted_tuples(changes_df) == [
        (2, "changed", 1, 1),
        (3, "removed", 1, 0),
        (4, "changed", 1, 2),
        (5, "added", 0, 1),
    ]
