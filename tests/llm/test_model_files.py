"""Tests for saving and loading models. All texts, labels and languages are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cohort_courier.errors import SettingsError
from cohort_courier.llm import model_files
from cohort_courier.llm.language_id import identify_languages, train_language_models
from cohort_courier.llm.quality_classifier import (
    HashingFeaturiser,
    QualityModel,
    score_quality,
    train_quality_model,
)
from cohort_courier.sources.workspace import temporary_tables
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import to_multiset

FEATURES = HashingFeaturiser(hash_bits=12, longest_ngram=3)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    docs = documents(spark, make_edge_case_documents(generate_text(3, 500)))
    model = train_quality_model(
        docs, docs.selectExpr("doc_id", "pmod(doc_id, 2) AS label"), FEATURES
    )
    model_files.save_quality_model(spark, model, f"{tmp_path}/model")
    loaded = model_files.load_quality_model(spark, f"{tmp_path}/model")
    assert (
        loaded.features == FEATURES
        and model.weights.any()
        and np.array_equal(loaded.weights, model.weights)
    )
    assert to_multiset(score_quality(docs, loaded)) == to_multiset(
        score_quality(docs, model)
    )


def test_saved_language_models_load_after_temporary_table_cleanup(spark, tmp_path):
    rows = [(n, generate_text(n, 30), "ba") for n in range(120)] + [
        (200, generate_text(0, 30, "αβ γο δε"), "el")
    ]
    docs = documents(
        spark, make_edge_case_documents(generate_text(3, 500, "fi gra lo"))
    )
    with temporary_tables(spark):
        models = train_language_models(documents(spark, rows, ", lang string"), order=3)
        expected = to_multiset(identify_languages(docs, models))
        model_files.save_language_models(models, f"{tmp_path}/models")
    loaded = model_files.load_language_models(spark, f"{tmp_path}/models")
    assert (
        loaded.ceilings == models.ceilings
        and loaded.ceilings[0] < loaded.ceilings[1] == np.inf
    )
    assert to_multiset(identify_languages(docs, loaded)) == expected


def test_save_rejects_overwrite_and_load_rejects_wrong_model_type(spark, tmp_path):
    untrained_model = QualityModel(FEATURES, np.zeros(FEATURES.width, np.float32))
    folder = f"{tmp_path}/model"
    model_files.save_quality_model(spark, untrained_model, folder)
    with pytest.raises(AnalysisException, match="already exists"):
        model_files.save_quality_model(
            spark, QualityModel(FEATURES, untrained_model.weights + 1), folder
        )
    assert np.array_equal(
        model_files.load_quality_model(spark, folder).weights, untrained_model.weights
    )
    with pytest.raises(SettingsError, match="no finished model"):
        model_files.load_language_models(spark, folder)
