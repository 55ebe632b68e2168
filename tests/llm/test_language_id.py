"""Tests for language identification, using synthetic languages generated from a few syllables each."""

import math
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, crc32, when

from cohort_courier.llm import kneser_ney, queries
from cohort_courier.llm.language_id import (
    compute_cross_entropies,
    identify_languages,
    train_language_models,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, to_sorted_tuples

SYLLABLES = {
    "ba": "ba do ken li mu nor",
    "el": "αβ γο δε λι μυ",
    "sch": "sch ä ung ken tz ei",
}
TRAINING_ROWS = [
    (n, generate_text(n, 60, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 120)
]


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(1000, None, "ba"), (1001, "42", "el"), (1002, "zzz", None)]
    return train_language_models(
        with_clashing_columns(
            documents(spark, TRAINING_ROWS + invalid_rows, ", lang string")
        )
    )


def ngrams(text, order=4):
    normalised = " " * (order - 1) + "".join(
        f"{word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    )
    return [
        normalised[start : start + order]
        for start in range(len(normalised) - order + 1)
    ]


def reference_kneser_ney(texts):
    """Return an interpolated Kneser-Ney probability function that follows the recursive definition."""
    counts = {4: Counter(gram for text in texts for gram in ngrams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram):
        if not gram:
            return 1 / 0x110000
        order_counts = counts[len(gram)]
        successor_counts = [
            count
            for observed, count in order_counts.items()
            if observed[:-1] == gram[:-1]
        ]
        if not successor_counts:
            return probability(gram[1:])
        n1, n2 = (
            sum(count == frequency for count in order_counts.values())
            for frequency in (1, 2)
        )
        discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
        return (
            max(order_counts[gram] - discount, 0)
            + discount * len(successor_counts) * probability(gram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.mark.parametrize("terms_per_pass", [10**6, 600])
def test_cross_entropies_match_reference_regardless_of_pass_count(
    spark, models, terms_per_pass
):
    texts = ["Bado, KENLI 12 mu!", "δελι schä", "xq😀 日本", "a", "a"]
    reference_models = [
        reference_kneser_ney([row[1] for row in TRAINING_ROWS if row[2] == lang])
        for lang in models.languages
    ]
    actual_df = compute_cross_entropies(
        documents(spark, zip([0, 1, 2, 3, 3], texts)), models, terms_per_pass
    )
    for text, row in zip(texts, actual_df.orderBy("doc_id").collect(), strict=True):
        grams = ngrams(text)
        expected = [
            -sum(math.log2(probability(gram)) for gram in grams) / len(grams)
            for probability in reference_models
        ]
        assert row.entropies == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("order", [2, 4, 6])
def test_ngrams_are_independent_of_chunk_size(monkeypatch, order):
    texts = pa.array(
        [
            text or ""
            for _, text in make_edge_case_documents(
                "1 2 3 4 A b İ 12 -- 34 !! ?? c, d. Ende"
            )
        ]
    )

    def collect_ngrams():
        ngrams_per_text = [[] for _ in texts]
        for row_indices, grams in kneser_ney.iter_ngram_chunks(texts, order):
            for row_index, gram in zip(
                row_indices.repeat(grams.per_text),
                grams.distinct[grams.sequence].tolist(),
                strict=True,
            ):
                ngrams_per_text[row_index].append(gram)
        return ngrams_per_text

    expected = collect_ngrams()
    monkeypatch.setattr(kneser_ney, "_STRETCH_CHARACTERS", 2)
    assert collect_ngrams() == expected


def test_known_languages_are_accepted_and_unknown_ones_rejected(spark, models):
    syllables_by_lang = SYLLABLES | {"und": "fi gra lo ki de wy"}
    rows = [
        (doc_id, generate_text(("new", doc_id), 60, syllables_by_lang[lang]), lang)
        for doc_id, lang in enumerate([*syllables_by_lang] * 50)
    ]
    docs = documents(spark, rows, ", lang string")
    predictions_df = identify_languages(docs, models).join(docs, "doc_id")
    confusion_matrix = to_multiset(predictions_df.select("lang", "language"))
    assert confusion_matrix["und", "und"] == 50 and all(
        confusion_matrix[lang, lang] >= 45 for lang in SYLLABLES
    )
    assert (
        predictions_df.filter(
            "lang != 'und' AND (closest != lang OR probability < 0.9)"
        ).count()
        == 0
    )


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs = queries.read_table(spark, sample, "documents")
    masked_lang = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, "hidden"
    ).otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    outcomes = to_multiset(
        held_out_df.selectExpr("lang = lang_pred", "score BETWEEN 0 AND 1")
    )
    assert outcomes[True, True] / outcomes.total() > 0.98


def test_edge_case_rows_are_undetermined_only_when_text_has_no_letters(spark, models):
    rows = make_edge_case_documents(generate_text(3, 400_000, SYLLABLES["el"])) + [
        (99, "́")
    ]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), models
    )
    expected = [
        (doc_id, *[not regex.search(r"\p{L}", text or "")] * 2) for doc_id, text in rows
    ]
    assert to_multiset(
        predictions_df.selectExpr("doc_id", "closest = 'und'", "probability = 0")
    ) == Counter(expected)
    assert identify_languages(documents(spark, []), models).collect() == []


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0.0)), (["zz", "aa"], ("aa", 0.5))]
)
def test_handles_empty_training_set_and_tied_languages(spark, languages, expected):
    trained_models = train_language_models(
        documents(
            spark, [(1, "same text", lang) for lang in languages], ", lang string"
        )
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "some text")]), trained_models
    )
    assert to_sorted_tuples(predictions_df.select("closest", "probability")) == [
        expected
    ]
