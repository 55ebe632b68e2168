from itertools import combinations

import numpy as np
import pytest

from cohort_courier.llm import queries
from cohort_courier.llm.binary_codes import Quantiser, normalise_rows
from cohort_courier.llm.embedding_dedup import CosineSearch, cluster_embeddings
from cohort_courier.sources.workspace import create_small_df
from tests.llm.corpus import reference_connected_components, with_clashing_columns
from tests.support import assert_agrees_with_sql, to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_near_duplicate_rows():
    """Build pairs just above and below the threshold, chains, a dense cluster and duplicates, mostly with one label."""
    rng = np.random.default_rng(1)
    anchors = normalise_rows(rng.normal(size=(90, 64)))
    above_threshold = make_vectors_at_cosine(anchors, 0.93001, rng)
    dense_cluster = make_vectors_at_cosine(anchors[:1].repeat(60, axis=0), 0.97, rng)
    batches = [
        anchors,
        above_threshold,
        make_vectors_at_cosine(above_threshold, 0.94, rng),
        7 * make_vectors_at_cosine(anchors, 0.92999, rng),
        dense_cluster,
        dense_cluster[:30],
    ]
    ids = rng.permutation(sum(map(len, batches))).tolist()
    labelled_vectors = [
        (vector.tolist(), int(index % 10 == 9))
        for batch in batches
        for index, vector in enumerate(batch)
    ]
    return [(vec_id, *row) for vec_id, row in zip(ids, labelled_vectors)]


def test_cosine_estimates_are_unbiased_and_respect_error_bound():
    rng = np.random.default_rng(2)
    vector = normalise_rows(np.eye(40)[:1] + 0.1)
    query_vector = make_vectors_at_cosine(vector, 0.93, rng)
    estimates, below_bound = [], []
    for seed in range(2000):
        quantiser = Quantiser(40, seed)
        codes, factors = quantiser.encode(vector)
        estimates.append(
            quantiser.estimate(codes, factors, quantiser.rotate(query_vector)).item()
        )
        below_bound.append(
            estimates[-1] < quantiser.lowest_estimate(factors, 0.93, 0.1).item()
        )
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.003)
    assert 0 < np.mean(below_bound) < 0.1


def test_lower_bound_prunes_nearly_all_unrelated_pairs():
    vectors, query_vectors = np.split(
        normalise_rows(np.random.default_rng(3).normal(size=(1000, 64))), 2
    )
    quantiser = Quantiser(64, 0)
    codes, factors = quantiser.encode(vectors)
    bounds = quantiser.lowest_estimate(factors, 0.93, 1e-6)
    assert (
        quantiser.estimate(codes, factors, quantiser.rotate(query_vectors))
        >= bounds[:, None]
    ).mean() < 1e-4


@pytest.mark.parametrize(
    ("block_rows", "hyperplanes"), [(2048, False), (50, False), (8, True)]
)
def test_degrees_and_clusters_match_brute_force_for_each_blocking_strategy(
    spark, block_rows, hyperplanes
):
    rows = make_near_duplicate_rows()
    search = CosineSearch(block_rows=block_rows, tables_per_pass=9)
    assert bool(search.hyperplanes(378)[1]) == hyperplanes
    unit_vectors = {
        vec_id: (normalise_rows(np.array([vector]))[0], label)
        for vec_id, vector, label in rows
    }
    edges = [
        (a, b)
        for (a, (u, label_a)), (b, (v, label_b)) in combinations(
            unit_vectors.items(), 2
        )
        if label_a == label_b and u @ v >= 0.93
    ]
    components = reference_connected_components(list(unit_vectors), edges)
    expected = [
        (node, sum(node in edge for edge in edges), root, node == root)
        for node, root in components.items()
    ]
    assert to_sorted_tuples(
        cluster_embeddings(create_small_df(spark, rows, SCHEMA), search)
    ) == sorted(expected)


def test_comparisons_per_vector_grow_sublinearly_with_rows_per_label():
    search = CosineSearch()
    assert search.hyperplanes(10**9)[0] < 5 * search.hyperplanes(10**6)[0] < 250


def test_report_matches_reference_sql(spark, sample, tmp_path):
    create_small_df(spark, make_near_duplicate_rows(), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    for folder in (sample, str(tmp_path)):
        report_df = queries.near_duplicate_embeddings(spark, folder)
        assert_agrees_with_sql(queries.near_duplicate_embeddings, report_df, folder)


def test_edge_case_vectors_are_singletons_and_duplicates_cluster_together(
    spark, either_size
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0] * 700, 1),
    ]
    singleton_rows += [(None, [1.0, 1.0], 1)]
    clustered_rows = [
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
    ]
    actual_df = cluster_embeddings(
        with_clashing_columns(
            create_small_df(spark, singleton_rows + clustered_rows, SCHEMA)
        )
    )
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id, _, _ in singleton_rows[-1:] + singleton_rows[:-1]
    ]
    assert to_sorted_tuples(actual_df) == expected + [
        (vec_id, 3, 30, vec_id == 30) for vec_id in (30, 30, 31, 32)
    ]


def test_empty_input_returns_empty_result(spark):
    assert cluster_embeddings(create_small_df(spark, [], SCHEMA)).count() == 0
