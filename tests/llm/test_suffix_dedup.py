import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cohort_courier.llm import queries, suffix_index
from cohort_courier.llm.suffix_arrays import SuffixSampling
from cohort_courier.llm.suffix_dedup import (
    cut_repeats,
    deduplicate_passages,
    find_repeats,
    remove_repeated_spans,
)
from cohort_courier.llm.suffix_index import IndexLayout, SuffixIndex, plan_layout
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan, query_duckdb, to_sorted_tuples


def spans_by_brute_force(rows, window=50):
    seen, spans = set(), {}
    for doc_id, text in sorted(
        {(doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None}
    ):
        windows, duplicate_mask = [
            text[i : i + window] for i in range(len(text) - window + 1)
        ], bytearray(len(text))
        for i, content in enumerate(windows):
            if content in seen:
                duplicate_mask[i : i + window] = b"x" * window
        seen.update(windows)
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
    return {doc_id: runs for doc_id, runs in spans.items() if runs}


def without(text, spans):
    content = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del content[start:stop]
    return bytes(content)


def collect_spans(repeats_df):
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in repeats_df.collect()
    }


def make_overlapping_texts(seed, window):
    """Generate (doc_id, text) rows from random words, repeated patterns and shared excerpts around the window size."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 200, "a b é 😀 \0 ken")]
    for i in range(150):
        parts = []
        for _ in range(rng.randrange(5)):
            source_text = rng.choice(texts)
            start = rng.randrange(len(source_text) + 1)
            excerpt = source_text[
                start : start + window + rng.choice([-2, -1, 0, 1, 2, 90])
            ]
            parts.append(
                rng.choice(
                    [excerpt] * 4
                    + [generate_text((seed, i), 25), "ab" * rng.randrange(window)]
                )
            )
        texts.append("".join(parts))
    return list(
        zip(
            rng.sample(range(-500, 500), len(texts) + 30),
            texts + rng.choices(texts, k=30),
        )
    )


def test_report_matches_brute_force_window_search(spark, sample):
    rows = sorted(
        to_multiset(query_duckdb(sample, "SELECT doc_id, text FROM documents"))
    )
    spans = defaultdict(list, spans_by_brute_force(rows))
    expected = []
    for doc_id, text in rows:
        size = len(text.encode())
        remaining = without(text, spans[doc_id])
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans[doc_id]),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert to_sorted_tuples(queries.repeated_passages(spark, sample)) == expected


@pytest.mark.parametrize(
    ("window", "batches", "shard_bytes"),
    [(50, 1, 10**6), (50, 5, 300), (8, 3, 2000), (33, 2, 2000)],
)
def test_spans_are_independent_of_batching_and_sharding(
    spark, window, batches, shard_bytes
):
    rows = make_overlapping_texts(batches, window)
    repeats_df = find_repeats(documents(spark, rows), window, batches, shard_bytes)
    assert collect_spans(repeats_df) == spans_by_brute_force(rows, window)


def test_index_merges_equal_size_levels_without_shuffling_them_and_drops_them_on_exit(
    spark, monkeypatch
):
    plans, map_groups = [], suffix_index.map_groups

    def capture_plan(*args):
        plans.append(get_physical_plan(result_df := map_groups(*args)))
        return result_df

    monkeypatch.setattr(suffix_index, "map_groups", capture_plan)
    texts = [generate_text(doc_id, 40) for doc_id in range(7)]
    sizes = []
    with SuffixIndex(
        spark, IndexLayout(SuffixSampling(50), shards=5, buckets=3)
    ) as index:
        for doc_id, text in enumerate(texts):
            assert index.add(documents(spark, [(doc_id, text)])).count() == 0
            sizes.append(index.level_sizes)
        matches_df = index.add(documents(spark, enumerate(texts)), remember=False)
        assert sizes == [
            [1],
            [2],
            [2, 1],
            [4],
            [4, 1],
            [4, 2],
            index.level_sizes,
        ] and index.level_sizes == [4, 2, 1]
    bounds_df = matches_df.groupBy("doc_id").agg(F.min("start"), F.max("stop"))
    assert to_sorted_tuples(bounds_df) == [
        (doc_id, 0, len(text)) for doc_id, text in enumerate(texts)
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1] * 8
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]


def test_duplicate_texts_and_common_passages_do_not_skew_shards(spark):
    passage = generate_text("passage", 12)
    duplicate_text = generate_text("copied", 10)
    rows = [
        (
            n,
            (
                duplicate_text
                if n % 3 == 0
                else f"{generate_text(n, 6)} {passage} {generate_text(-n, 6)}"
            ),
        )
        for n in range(3000)
    ]
    docs = documents(spark, rows)

    def get_max_shard_fraction(layout):
        payloads_df = SuffixIndex(spark, layout)._with_levels(
            suffix_index._select_binary_texts(docs)
        )
        shard_sizes = to_sorted_tuples(
            payloads_df.groupBy("shard")
            .agg(F.sum(length("entries") + length("places")))
            .drop("shard")
        )
        return shard_sizes[-1][0] / sum(size for (size,) in shard_sizes)

    layout = plan_layout(docs, 50, shard_bytes=4000)
    assert (
        get_max_shard_fraction(layout)
        < 0.03
        < 0.1
        < get_max_shard_fraction(
            IndexLayout(layout.sampling, layout.shards, layout.buckets)
        )
    )
    assert collect_spans(
        find_repeats(docs, batches=2, shard_bytes=4000)
    ) == spans_by_brute_force(rows)


def test_returns_remaining_bytes_for_edge_case_rows(spark, either_size):
    long_text = "a" * 400_000 + generate_text(4, 30_000)
    rows = make_edge_case_documents(long_text) + [
        (500, long_text[399_000:450_000]),
        (None, long_text[-99:]),
    ]
    rows += [(600, generate_text(1, 60))] * 2
    docs = with_clashing_columns(documents(spark, rows))
    spans = spans_by_brute_force(rows)
    result_df = cut_repeats(docs, find_repeats(docs, batches=2)).select(
        "doc_id", "kept"
    )
    assert to_multiset(result_df) == Counter(
        (doc_id, without(text, spans.get(doc_id, []))) for doc_id, text in rows
    )


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(5, 20)
    rows = [
        (1, f"é{passage}é"),
        (2, f"xũ{passage}èy"),
        (3, passage),
        (4, None),
        (5, generate_text(6, 20) * 2),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = deduplicate_passages(docs, batches=2)
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        rows[0],
        (2, "xy"),
        (3, ""),
        *rows[3:],
    ]
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df.drop("text")
    ) == to_multiset(docs.drop("text"))


def test_texts_without_spans_bypass_shuffle_when_spans_exceed_broadcast_threshold(
    spark, small_broadcasts
):
    docs = spark.range(3001).selectExpr(
        "nullif(id, 3000) AS doc_id", "'abcdef' AS text"
    )
    repeats_df = spark.range(0, 3000, 3).selectExpr(
        "id AS doc_id", "array(struct(1 AS start, 4 AS stop)) AS spans"
    )
    deduped_df = remove_repeated_spans(docs, repeats_df)
    # Split the plan on the documents scan that ends each union branch.
    join_branch, bypass_branch, _ = get_physical_plan(deduped_df).split(
        "Range (0, 3001"
    )
    assert (
        "Union" in join_branch
        and "ShuffledHashJoin" in join_branch
        and "ShuffledHashJoin" not in bypass_branch
    )
    assert to_sorted_tuples(deduped_df) == [
        (None, "abcdef"),
        *((n, "abcdef" if n % 3 else "aef") for n in range(3000)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).collect() == []
