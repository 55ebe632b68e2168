import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from cohort_courier import SettingsError
from cohort_courier.llm import queries
from cohort_courier.llm.token_counts import TokenCounter, count_tokens
from cohort_courier.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, query_duckdb, to_sorted_tuples


def reference_token_counts(texts, filename=queries.TOKENIZER_FILE):
    if filename.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=tokenizer_path(filename)
                ).encode(texts),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(filename))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def make_constant_token_counter(token_count, digest="made-up"):
    """Return a stub counter with a fixed count per text, so tests can distinguish cache hits from misses."""
    return TokenCounter(lambda texts: pa.array([token_count] * len(texts)), digest)


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name):
    rng = random.Random(1)
    fragments = [*"   \n\t\xa0 \x1c'sa1.é😀", "'ll", "the", "<|endoftext|>", "<s>"]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(3000)]
    counter = TokenCounter.from_file(spark, tokenizer_path(name))
    assert counter.count(pa.array(texts)).to_pylist() == reference_token_counts(
        texts, name
    )


def test_report_matches_reference_token_counts(spark, sample):
    ids, texts = zip(
        *sorted(to_multiset(query_duckdb(sample, "SELECT doc_id, text FROM documents")))
    )
    counts = reference_token_counts(list(texts))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(ids, texts, counts)
    ]
    assert to_sorted_tuples(queries.document_token_counts(spark, sample)) == expected


def test_only_distinct_cache_misses_are_tokenized_and_appended(
    spark, tmp_path, either_size
):
    def get_counts_and_cache_size(texts, counter, **options):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), counter, str(tmp_path), **options
        )
        return [row[-1] for row in to_sorted_tuples(counts_df)], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert get_counts_and_cache_size(
        ["a", "b", "a", None, ""], make_constant_token_counter(1)
    ) == ([1] * 5, 3)
    assert get_counts_and_cache_size(
        ["b", "c", "c", "A"], make_constant_token_counter(2), normalise=lower
    ) == ([1, 2, 2, 1], 4)
    assert get_counts_and_cache_size(["a", "c"], make_constant_token_counter(3)) == (
        [1, 2],
        4,
    )
    assert get_counts_and_cache_size(
        ["a"], replace(make_constant_token_counter(4), digest="newer")
    ) == ([4], 5)


def test_duplicate_cache_entries_do_not_duplicate_output_rows(spark, tmp_path):
    docs = documents(spark, [(1, "a")])
    partition_path = f"{tmp_path}/tokenizer_digest=made-up"
    count_tokens(docs, make_constant_token_counter(7), str(tmp_path))
    spark.read.parquet(partition_path).drop("run").write.parquet(
        f"{partition_path}/run=overlapping"
    )
    assert to_sorted_tuples(
        count_tokens(docs, make_constant_token_counter(8), str(tmp_path))
    ) == [(1, 1, 7)]


def test_uncommitted_files_are_not_read_or_deleted(spark, tmp_path):
    uncommitted_file = (
        tmp_path
        / "tokenizer_digest=made-up"
        / "run=unfinished"
        / "_temporary"
        / "part-0.parquet"
    )
    uncommitted_file.parent.mkdir(parents=True)
    uncommitted_file.write_text("half a file, made up for the test")
    assert to_sorted_tuples(
        count_tokens(
            documents(spark, [(1, "a")]), make_constant_token_counter(7), str(tmp_path)
        )
    ) == [(1, 1, 7)]
    assert uncommitted_file.exists()


def test_tokenizes_each_text_once_despite_duplicates_and_null_ids(
    spark, tmp_path, either_size
):
    rows = (
        [(n, "copy") for n in range(300)]
        + [(300, "repeat")] * 300
        + [(None, "no id")] * 2
        + [(None, "copy")]
    )
    counts_df = count_tokens(
        documents(spark, rows), make_constant_token_counter(5), str(tmp_path)
    )
    assert to_multiset(counts_df) == Counter(
        (doc_id, len(text), 5) for doc_id, text in rows
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_counts_tokens_for_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_documents(generate_text(3, 100_000))
    counter = TokenCounter.from_file(spark, tokenizer_path("byte_bpe_50k.json"))
    texts = [text or "" for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        (len(text.encode()) for text in texts),
        reference_token_counts(texts),
    )
    assert to_multiset(
        count_tokens(
            with_clashing_columns(documents(spark, rows)), counter, str(tmp_path)
        )
    ) == Counter(expected)
    assert (
        count_tokens(documents(spark, []), counter, f"{tmp_path}/unused").collect()
        == []
    )


@pytest.mark.parametrize("name", ["absent.json", "README.md"])
def test_missing_or_invalid_tokenizer_error_includes_filename(spark, name):
    with pytest.raises(SettingsError, match=name):
        TokenCounter.from_file(spark, tokenizer_path(name))
