import base64
import hashlib
import random
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohort_courier.llm import queries
from cohort_courier.llm.bpe import (
    Encoder,
    decode_documents,
    encode_documents,
    split_pattern,
)
from cohort_courier.llm.prefix_table import PrefixTable, Vocabulary
from cohort_courier.llm.tokenizer_files import tokenizer_path
from cohort_courier.llm.word_memo import SPLIT_PATTERN, WordCache
from cohort_courier.sources.workspace import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_physical_plan, query_duckdb, to_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\n\t\r\xa0\x1c\x85\u2003'sdtal1.=$é😀",
    "'ll",
    "  ",
    "the",
    "--",
    "00",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_vocabulary_and_tiktoken(ranks):
    return Vocabulary(ranks), tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_encoding_mismatches(texts, vocabulary, reference_encoder):
    actual = Encoder(vocabulary, split_pattern())(pa.array(texts)).to_pylist()
    return [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference_encoder.encode_ordinary(text)
    ]


@cache
def loaded(name=queries.RANK_FILE):
    lines = Path(tokenizer_path(name)).read_bytes().splitlines()
    return build_vocabulary_and_tiktoken(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=20))
def test_encoding_matches_tiktoken_for_arbitrary_text(name, texts):
    vocabulary, reference_encoder = loaded(name)
    assert find_encoding_mismatches(texts, vocabulary, reference_encoder) == []


def test_pretokenization_matches_tiktoken_across_code_points():
    vocabulary, reference_encoder = loaded()
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        f"{character}'s\n\n{character} \n{character}\n\n" for character in characters
    ]
    assert find_encoding_mismatches(texts, vocabulary, reference_encoder) == []


def test_splitting_at_word_boundaries_preserves_tokens():
    texts = [
        "".join(chars)
        for chars in product(["s", " ", "\n", "'", ".", "1", "é", "\xa0"], repeat=5)
    ]
    assert find_encoding_mismatches(texts, *loaded()) == []


@pytest.mark.parametrize("seed", range(20))
def test_ties_and_overlapping_merges_in_a_two_letter_vocabulary(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    for _ in range(25):
        vocabulary, reference_encoder = build_vocabulary_and_tiktoken(ranks)
        first, second, *_ = reference_encoder.encode_ordinary(
            "".join(rng.choices("aab", k=80))
        )
        ranks[vocabulary.tokens[first] + vocabulary.tokens[second]] = len(ranks)
    texts = ["".join(rng.choices("aab", k=length)) for length in range(100)]
    assert find_encoding_mismatches(texts, vocabulary, reference_encoder) == []


def test_appends_and_edits_match_tiktoken_and_recompute_only_nearby_entries():
    (vocabulary, reference_encoder), rng = loaded(), random.Random(1)
    table = PrefixTable(vocabulary)
    for word in generate_text(1, 700).split():
        table.append(word.encode())
    for _ in range(60):
        assert table.tokens() == reference_encoder.encode_ordinary(table.data.decode())
        start = rng.randrange(len(table.data))
        stop = min(start + rng.randrange(9), len(table.data))
        expected = (
            table.data[:start]
            + (replacement := b"the" * rng.randrange(3))
            + table.data[stop:]
        )
        assert table.replace(start, stop, replacement) < 300 < len(table.data) / 10
        assert table.data == expected


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="token 256"):
        Vocabulary(BYTE_RANKS | {b"abc": 256})


def test_word_cache_is_cleared_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.append(words)
        return map(len, words)

    word_cache = WordCache(compute_lengths, max_bytes=300)
    assert [
        word_cache.look_up(pa.array([text]))[0] for text in ("b a a", "b cc", "b")
    ] == [[1, 2], [1, 3], [1]]
    assert cache_misses == [[b" a", b"b"], [b" cc"], [b"b"]]


def test_edge_case_rows_round_trip_losslessly(spark):
    (vocabulary, reference_encoder), rows = loaded(), make_edge_case_documents(
        generate_text(2, 300_000) + "a" * 30_000
    )
    encoded_df = encode_documents(
        with_clashing_columns(documents(spark, rows)), vocabulary
    )
    actual_df = decode_documents(encoded_df, vocabulary).selectExpr(
        "doc_id", "string(token_ids)", "decoded"
    )
    expected = [
        (
            doc_id,
            str(reference_encoder.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(actual_df) == Counter(expected)
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [-5], [64, 2**40]]
    decoded_df = decode_documents(
        create_small_df(spark, enumerate(id_lists), "id int, token_ids array<long>"),
        loaded()[0],
    )
    assert [
        value for _, value in to_sorted_tuples(decoded_df.select("id", "decoded"))
    ] == [b"ab", b"", None, None, None, None]


def test_round_trip_report_matches_tiktoken_in_one_pass_without_shuffle(spark, sample):
    def build_expected_row(doc_id, text):
        ids = loaded()[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    report_df = queries.token_round_trip(spark, sample)
    assert to_sorted_tuples(report_df) == sorted(
        build_expected_row(*row)
        for row in to_multiset(query_duckdb(sample, "SELECT #1, #2 FROM documents"))
    )
    assert get_physical_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(report_df)
