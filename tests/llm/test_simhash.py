import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from cohort_courier.llm import queries, simhash
from cohort_courier.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    grid_masks,
    simhash_groups,
)
from cohort_courier.llm.tiles import TILE_COLUMNS, with_tiles
from cohort_courier.sources.workspace import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import to_multiset, query_duckdb, to_sorted_tuples


def fingerprint(text, shingle_words=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_by_brute_force(fingerprints, max_distance=4):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(list(fingerprints), edges)


def test_report_matches_brute_force_pairwise_comparison(spark, sample):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in to_multiset(
            query_duckdb(sample, "SELECT #1, #2 FROM documents")
        )
    }
    groups = groups_by_brute_force(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert to_sorted_tuples(queries.near_duplicate_documents(spark, sample)) == expected
    assert len(set(groups.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize("shingle_words", [1, 2, 4])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, shingle_words):
    monkeypatch.setattr(simhash, "_STRETCH", re.compile(rb"(?s).{1,5}\S*"))
    texts = [text or "" for _, text in make_edge_case_documents(f"Far{' ' * 30}Apart")]
    actual = simhash._compute_fingerprints(shingle_words, pa.array(texts)).to_pylist()
    assert [value % 2**64 for value in actual] == [
        fingerprint(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize("max_distance", range(6))
def test_points_within_max_distance_share_a_cell_in_some_grid(max_distance):
    masks = grid_masks(max_distance)
    for axes in combinations([0b11 << 2 * axis for axis in range(32)], max_distance):
        differing_bits = sum(axes)
        assert any(not mask & differing_bits for mask in masks)


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(4, 1024), (4, 8), (2, 8), (6, 1024)]
)
def test_connected_components_match_brute_force_in_dense_cells(
    spark, configure, max_distance, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng, values = random.Random(max_distance), set()
    for centre in (
        [0] * 150 + [2**64 - 1] * 20 + [rng.getrandbits(64) for _ in range(250)]
    ):
        flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
        values |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    values = [value - 2**63 for value in values]
    edges = to_sorted_tuples(
        link_similar_fingerprints(
            create_small_df(spark, zip(values), "fingerprint long"),
            max_distance,
            block_rows,
        )
    )
    assert reference_connected_components(values, edges) == groups_by_brute_force(
        dict(zip(values, values)), max_distance
    )


def test_skewed_cell_is_split_into_small_tiles_covering_all_pairs(spark):
    points = spark.range(600).selectExpr("id", "IF(id % 3 = 0, -1, id) AS cell")
    tiles = (
        with_tiles(points, ["cell"], "id", block_rows=20)
        .groupBy("cell", *TILE_COLUMNS)
        .agg({"id": "collect_list"})
    )
    tile_members = [sorted(row[-1]) for row in tiles.collect()]
    assert max(map(len, tile_members)) < 70
    assert {pair for tile in tile_members for pair in combinations(tile, 2)} == set(
        combinations(range(0, 600, 3), 2)
    )


def test_fingerprints_edge_case_rows_and_groups_blank_texts_together(
    spark, either_size
):
    rows = make_edge_case_documents(generate_text(3, 20_000))
    groups_df = simhash_groups(with_clashing_columns(documents(spark, rows)))
    expected = [
        (doc_id, f"{(value := fingerprint(text)):X}", doc_id if value else 0)
        for doc_id, text in rows
    ]
    assert to_multiset(
        groups_df.selectExpr("doc_id", "hex(fingerprint)", "component_id")
    ) == Counter(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark, either_size):
    text = generate_text(4, 3000)
    other_text = generate_text(5, 80)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text.upper()),
        (9, other_text),
        (None, "alone"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + [(doc_id, other_text) for doc_id in range(10, 200)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs)
    assert to_sorted_tuples(deduped_df.select("doc_id")) == [(None,), (3,), (9,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
