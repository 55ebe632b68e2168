"""Tests for incrementally re-encoding stored tokens after their text changes."""

import random

from cohort_courier.llm.bpe import _unchanged_affix_lengths, reencode_documents
from cohort_courier.llm.prefix_table import PrefixTable
from cohort_courier.sources.workspace import create_small_df
from tests.llm.corpus import generate_text
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS, loaded


def test_incremental_reencoding_matches_full_encoding(spark):
    (vocabulary, reference_encoder), rng = loaded(), random.Random(1)
    rows = [(None, "never encoded"), ([10**6], "unknown id"), ([64], None), ([], "")]
    for _ in range(3000):
        prefix, old, new, suffix = (
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(4)
        )
        rows.append(
            (
                reference_encoder.encode_ordinary(prefix + old + suffix),
                prefix + new + suffix,
            )
        )
    actual = reencode_documents(
        create_small_df(spark, rows, "token_ids array<int>, text string"), vocabulary
    ).collect()
    assert [row.token_ids for row in actual] == [
        reference_encoder.encode_ordinary(text or "") for _, text in rows
    ]


def test_reencodes_only_words_around_an_edit():
    affix_lengths = _unchanged_affix_lengths(
        b"one two three four five six", b"one two 3 four five six"
    )
    assert affix_lengths == (len("one two"), len(" five six"))


def test_long_piece_reuses_prefix_and_suffix_of_previous_piece():
    (vocabulary, reference_encoder), letters = loaded(), generate_text(1, 400).replace(
        " ", ""
    )
    table = PrefixTable(vocabulary)
    for piece in (
        letters,
        letters[:500] + "x" + letters[503:],
        "y" + letters,
        letters[9:],
        letters + letters,
    ):
        table.move_to(piece.encode())
        assert table.tokens() == reference_encoder.encode_ordinary(piece)
