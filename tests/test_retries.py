"""Verify that retrying a failed task does not change output files or row counts."""

import random

import pytest
from pyspark import TaskContext, cloudpickle

import tests
from cohort_courier.functions.crc32c import crc32c
from cohort_courier.operators.lookup import Lookup
from cohort_courier.sources import transfer
from cohort_courier.sources.delivery import Delivery
from tests.support import to_multiset, read_file_records


@pytest.fixture(autouse=True)
def functions_travel_to_the_workers():
    cloudpickle.register_pickle_by_value(tests)
    yield
    cloudpickle.unregister_pickle_by_value(tests)


def fail_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        raise ConnectionError("lost by the test")


def with_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it has yielded all its batches."""

    def yield_then_fail(batches):
        yield from batches
        fail_first_attempt()

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_write_does_not_duplicate_records_or_inflate_count(spark, tmp_path):
    assert (
        Delivery(spark, str(tmp_path)).write_table(
            "ids", with_first_attempt_failure(spark.range(0, 50_000, 1, 2))
        )
        == 50_000
    )
    assert [
        int(record["id"])
        for record in read_file_records(tmp_path / "DATAFILES/IDS.csv")
    ] == list(range(50_000))
    assert not list(tmp_path.rglob("[._]*"))


def test_retried_salted_join_returns_each_row_exactly_once(spark, as_if_large):
    fact_df = spark.range(0, 900, 1, 3).selectExpr("IF(id % 3 = 0, 1, id) AS id")
    lookup_df = spark.range(900).selectExpr("id", "2 * id AS twice")
    assert to_multiset(
        Lookup(lookup_df, "id").attach(with_first_attempt_failure(fact_df))
    ) == to_multiset(fact_df.join(lookup_df, "id"))


def test_retried_copy_produces_same_file_and_checksum(spark, tmp_path, monkeypatch):
    original_move = transfer._move

    def move_then_fail(*args):
        result = original_move(*args)
        fail_first_attempt()
        return result

    monkeypatch.setattr(transfer, "_move", move_then_fail)
    monkeypatch.setattr(transfer, "RANGE_BYTES", 4000)
    content = random.Random(8).randbytes(10_000)
    (tmp_path / "source").write_bytes(content)
    copied = transfer.copy_files(
        spark,
        {f"{tmp_path}/source": f"{tmp_path}/target"},
        single_files=True,
        with_crc=True,
    )
    assert (tmp_path / "target").read_bytes() == content
    assert list(copied.values()) == [(len(content), f"{crc32c(content):08x}")]
