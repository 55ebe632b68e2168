import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from cohort_courier.llm.selection import (
    _BitSlicedCodes,
    replicate_documents,
    select_one_row_per_key,
    row_key,
)
from tests.llm.corpus import documents
from tests.support import to_multiset, shuffled_schemas


def select_documents(docs, copies_expr):
    decisions = docs.select(
        "doc_id", row_key("text"), expr(copies_expr).alias("copies")
    )
    return replicate_documents(docs, decisions, F.sum("copies"), ["text"])


def count_text_shuffles(df):
    return sum("text" in schema for schema in shuffled_schemas(df))


def test_drops_keeps_or_replicates_documents_and_sums_copies_of_duplicates(
    spark, either_size
):
    docs = spark.range(90).selectExpr("least(id, 61) AS doc_id", "'one text' AS text")
    expected = Counter(
        {(doc_id, "one text"): doc_id % 3 for doc_id in range(61)}
    ) + Counter({(61, "one text"): 29})
    assert to_multiset(select_documents(docs, "doc_id % 3")) == expected


def test_supports_arbitrary_ids_and_copy_counts(spark, either_size):
    rng = random.Random(0)
    ids = [
        *range(-130, 130),
        2**63 - 1,
        -(2**63),
        *rng.choices(range(-64, 64), k=40),
        *[None] * 30,
    ]
    rows = [(doc_id, str(rng.randrange(11))) for doc_id in ids]
    expected = Counter(row for row in rows for _ in range(int(row[1])))
    assert (
        to_multiset(select_documents(documents(spark, rows), "int(text)")) == expected
    )


@pytest.mark.parametrize("doc_id", ["string(id)", "int(id)", "bigint(NULL)"])
def test_supports_string_int_and_null_ids(spark, doc_id):
    docs = spark.range(200).selectExpr(f"{doc_id} AS doc_id", "string(id) AS text")
    assert to_multiset(
        select_documents(docs, "int(text) % 3").select("text")
    ) == Counter({(str(n),): n % 3 for n in range(200)})


def test_dense_ids_avoid_text_shuffle_when_most_documents_change(
    spark, small_broadcasts
):
    selected_df = select_documents(
        spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text"), "doc_id % 4"
    )
    assert not shuffled_schemas(selected_df) and selected_df.count() == 7500


def test_few_changes_avoid_text_shuffle_when_decisions_exceed_broadcast_threshold(
    spark, small_broadcasts
):
    sparse_id_docs = spark.range(5000).selectExpr(
        "xxhash64(id) AS doc_id", "string(id) AS text"
    )
    few_changes_df = select_documents(sparse_id_docs, "int(int(text) % 100 != 0)")
    many_changes_df = select_documents(sparse_id_docs, "int(text) % 2")
    assert (
        not shuffled_schemas(few_changes_df)
        and count_text_shuffles(many_changes_df) == 1
    )
    assert (few_changes_df.count(), many_changes_df.count()) == (4950, 2500)


def test_selects_many_rows_without_shuffle(spark, small_broadcasts):
    docs = (
        spark.range(5000)
        .selectExpr("id AS doc_id", "string(id) AS text")
        .select("*", row_key("text"))
    )
    requested_df = docs.filter("doc_id % 5 != 0")
    selected_df = select_one_row_per_key(
        docs,
        requested_df.selectExpr("doc_id", "row_key", "1 AS n_rows"),
        "row_key",
        docs.drop("text"),
    )
    assert not shuffled_schemas(selected_df) and to_multiset(
        selected_df
    ) == to_multiset(requested_df)


def test_selects_only_requested_text_for_duplicate_ids(spark, either_size):
    rows = [
        (1, "wanted"),
        (1, "wanted"),
        (1, "other"),
        (2, "wanted"),
        (3, "other"),
        (None, "wanted"),
        (None, "other"),
    ]
    docs = documents(spark, rows).select("*", row_key("text"))
    requested_df = (
        docs.filter("text = 'wanted'")
        .groupBy("doc_id", "row_key")
        .agg(count("*").alias("n_rows"))
    )
    selected_df = select_one_row_per_key(
        docs, requested_df, "row_key", docs.drop("text")
    )
    assert to_multiset(selected_df.drop("row_key")) == Counter(
        (doc_id, "wanted") for doc_id in (1, 2, None)
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_hot_key_does_not_skew_partitions(spark, as_if_large, configure, hot_id):
    configure({"spark.sql.shuffle.partitions": "16"})
    ids_df = spark.range(30_000, numPartitions=16)
    docs = ids_df.selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "string(id) AS text"
    )
    coded_df = (
        _BitSlicedCodes(docs.selectExpr("doc_id", "1 AS n_rows", "3 AS code"))
        .attach(docs)
        .filter("_code > 0")
    )
    for df, expected_count in (
        (coded_df, 30_000),
        (select_documents(docs, "2"), 60_000),
    ):
        partition_sizes = to_multiset(df.select(spark_partition_id())).values()
        assert (
            sum(partition_sizes) == expected_count
            and max(partition_sizes) < 0.2 * expected_count
        )
