import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from cohort_courier.llm import queries
from cohort_courier.llm.quality_classifier import (
    HashingFeaturiser,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from cohort_courier.sources.workspace import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan, to_sorted_tuples


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def vectorize(texts, featuriser=HashingFeaturiser()):
    vectors = [{} for _ in texts]
    for row_idx, feature_idx, value in zip(*featuriser.of(pa.array(texts))):
        vectors[row_idx][int(feature_idx)] = float(value)
    return vectors


def test_predicts_held_out_labels_without_shuffle(spark, sample):
    report = queries.quality_scores(spark, sample)
    held_out = report.filter("held_out").join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(held_out.select("quality", "predicted"))
    for label in (0, 1):
        assert (
            confusion_matrix[label, label]
            / (confusion_matrix[label, 0] + confusion_matrix[label, 1])
            > 0.85
        )
    assert report.filter(
        "score BETWEEN 0 AND 1"
    ).count() == 1000 and "Exchange" not in get_physical_plan(report)


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    queries.read_table(spark, sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = queries.read_table(spark, sample, "labels")
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        queries.quality_scores(spark, sample)
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    featuriser = HashingFeaturiser(longest_ngram=3)
    assert vectorize(texts, featuriser) == [
        vectorize([text], featuriser)[0] for text in texts
    ]
    ngram_shares = [
        value**2 for idx, value in vectorize(["a b, a b"])[0].items() if idx < 2**20
    ]
    assert sorted(round(9 * share) for share in ngram_shares) == [1, 1, 1, 2, 2, 2]


def test_weight_updates_match_reference_ftrl_proximal(spark):
    text = "one made-up text, one example"
    config = TrainingConfig(mixings=2, passes=2, l1=0.1)
    (vector,), z, sq_grad_sums = (
        vectorize([text]),
        defaultdict(float),
        defaultdict(float),
    )

    def compute_weight(idx):
        if abs(z[idx]) <= config.l1:
            return 0.0
        inverse_rate = (
            config.beta + math.sqrt(sq_grad_sums[idx])
        ) / config.alpha + config.l2
        return -(z[idx] - math.copysign(config.l1, z[idx])) / inverse_rate

    for _ in range(4):
        weights = {idx: compute_weight(idx) for idx in vector}
        error = (
            1
            / (
                1
                + math.exp(-sum(weights[idx] * value for idx, value in vector.items()))
            )
            - 1
        )
        for idx, value in vector.items():
            new_sum = sq_grad_sums[idx] + (error * value) ** 2
            z[idx] += (
                error * value
                - (math.sqrt(new_sum) - math.sqrt(sq_grad_sums[idx]))
                / config.alpha
                * weights[idx]
            )
            sq_grad_sums[idx] = new_sum

    model = train_quality_model(
        documents(spark, [(1, text)]), make_labels_df(spark, [(1, 1)]), training=config
    )
    assert model.weights[list(vector)] == pytest.approx(
        [compute_weight(idx) for idx in vector], abs=1e-4
    )
    assert 0 < np.count_nonzero(model.weights) <= len(vector)


def test_sharded_training_learns_word_order_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [
        (n, f"{generate_text(n, 8)} {'red fox' if n % 2 else 'fox red'}")
        for n in range(400)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, [(n, n % 2) for n in range(300)])
    config = TrainingConfig(max_examples=240, shard_examples=60)
    model_a, model_b = (
        train_quality_model(docs.repartition(n), labels, training=config)
        for n in (1, 7)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert (
        score_quality(docs, model_a)
        .filter("doc_id >= 300 AND round(score) = doc_id % 2")
        .count()
        > 95
    )


def test_max_examples_samples_rows_with_lowest_hashes(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "concat('made-up text ', id) AS text"
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    config = TrainingConfig(max_examples=30, mixings=1)
    sampled_labels = labels.orderBy(xxhash64(lit(config.seed), "doc_id")).limit(30)
    model_a, model_b = (
        train_quality_model(docs, df, HashingFeaturiser(hash_bits=12), config)
        for df in (labels, sampled_labels)
    )
    assert model_a.weights.any() and np.array_equal(model_a.weights, model_b.weights)


def test_shard_count_grows_with_text_size():
    config = TrainingConfig(shard_examples=100, shard_bytes=1000)
    assert [
        config.shards(*size) for size in [(0, 0), (250, 900), (250, 7500), (2, 10**9)]
    ] == [1, 3, 8, 2]


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = make_edge_case_documents(generate_text(3, 400_000))
    docs = with_clashing_columns(documents(spark, rows))
    labels = make_labels_df(
        spark,
        [
            (0, 0),
            (1, 0),
            (1, 0),
            (5, None),
            (None, 1),
            (999, 1),
            (-(2**63), 1),
            (2**63 - 1, 1),
        ],
    )
    model = train_quality_model(docs, with_clashing_columns(labels))
    scored_rows = to_sorted_tuples(score_quality(docs, model).select("doc_id", "score"))
    assert Counter(doc_id for doc_id, _ in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    scores = dict(scored_rows)
    assert 0 < scores[0] == scores[1] < 0.5 < scores[2**63 - 1] < 1


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert to_sorted_tuples(
        score_quality(documents(spark, [(1, "any text")]), model)
    ) == [(1, "any text", 0.5)]
    assert score_quality(documents(spark, []), model).collect() == []
