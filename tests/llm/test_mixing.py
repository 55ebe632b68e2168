import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cohort_courier.llm import queries
from cohort_courier.llm.mixing import (
    mix_documents,
    weights_by_name,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpus import documents, make_edge_case_documents, with_clashing_columns
from tests.support import to_multiset, to_sorted_tuples

WEIGHTS = (1, 2, 3)


def make_skewed_corpus():
    rng = random.Random(1)
    counts = {"a": 400, "B": 2, "é": 150, "😀": 25, "￿": 70, "": 200, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * int(rng.paretovariate(1.5) * 10), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(WEIGHTS))
    )
    targets, excess = dict.fromkeys(sizes, 0.0), sum(sizes.values())
    while excess > 1e-9:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 3 * sizes[source]
        }
        for source, weight in uncapped_weights.items():
            targets[source] += excess * weight / sum(uncapped_weights.values())
        excess = sum(
            max(target - 3 * sizes[source], 0) for source, target in targets.items()
        )
        targets = {
            source: min(target, 3 * sizes[source]) for source, target in targets.items()
        }
    return targets


def test_each_source_is_within_one_document_of_its_target(spark, sample, tmp_path):
    documents(spark, make_skewed_corpus(), ", source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for folder in (sample, str(tmp_path)):
        rows_by_source = defaultdict(list)
        for row in queries.source_mix(spark, folder).collect():
            rows_by_source[row.source].append(row)
        sizes = Counter()
        for source, text in (
            queries.read_table(spark, folder, "documents")
            .select("source", "text")
            .collect()
        ):
            sizes[source] += len(text.encode().split())
        for source, target in reference_targets(sizes).items():
            rows, expected_copies = rows_by_source[source], target / sizes[source]
            assert all(
                (row.source_size, row.target) == (sizes[source], pytest.approx(target))
                for row in rows
            )
            assert abs(sum(row.taken for row in rows) - target) <= max(
                row["size"] for row in rows
            )
            assert {row.copies for row in rows} <= {
                math.floor(expected_copies),
                math.ceil(expected_copies),
            }


def test_mix_depends_on_seed_but_not_partitioning(spark, configure):
    docs = documents(spark, make_skewed_corpus(), ", source string")
    weight = round_robin_weights(WEIGHTS)
    baseline = to_multiset(plan_mix(docs, weight))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        to_multiset(plan_mix(docs.repartition(11), weight))
        == baseline
        != to_multiset(plan_mix(docs, weight, seed=1))
    )


@pytest.mark.parametrize("doc_id", ["id", "7L"], ids=["copies", "repeated rows"])
def test_duplicate_texts_in_one_source_do_not_cause_partition_skew(
    spark, as_if_large, configure, doc_id
):
    configure(
        {"spark.sql.shuffle.partitions": "24", "spark.sql.files.minPartitionNum": "24"}
    )
    docs = spark.range(0, 6000, 1, 24).selectExpr(
        f"{doc_id} AS doc_id", "'one text' AS text", "'hot' AS source"
    )
    plan_df = plan_mix(docs, weights_by_name({"hot": 1}), share=0.25)
    partition_totals = (
        plan_df.groupBy(spark_partition_id()).agg(F.sum("copies")).collect()
    )
    assert (
        sum(copies for _, copies in partition_totals) == 1500
        and max(copies for _, copies in partition_totals) < 400
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, "a b", None), (3, "a b", "y")], ", source string"
    )
    mixed_df = mix_documents(
        docs, weights_by_name({"x": 1, None: 5}), share=10, max_copies=2
    )
    assert to_sorted_tuples(mixed_df.select("doc_id")) == [(1,), (1,), (2,), (2,)]


def test_edge_case_rows_are_upsampled_as_planned_with_columns_preserved(
    spark, either_size
):
    rows = [
        (doc_id, text, "b" if text else None)
        for doc_id, text in make_edge_case_documents("w " * 100)
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (500, "w " * 300_000, "a")], ", source string")
    )
    plan_df, mixed_df = (
        transform(docs, round_robin_weights(WEIGHTS))
        for transform in (plan_mix, mix_documents)
    )
    assert to_multiset(plan_df.select("doc_id", "size")) == to_multiset(
        docs.selectExpr("doc_id", r"nvl(regexp_count(text, r'\S+'), 0)")
    )
    assert mixed_df.columns == docs.columns
    expected_counts = {
        row: 3 * count
        for row, count in to_multiset(docs.filter("source = 'b'")).items()
    }
    assert to_multiset(mixed_df.filter("NOT source <=> 'a'")) == expected_counts


def test_empty_input_returns_empty_result(spark):
    assert (
        mix_documents(
            documents(spark, [], ", source string"), round_robin_weights(WEIGHTS)
        ).collect()
        == []
    )
