"""Save and load trained models for reuse on later batches of documents.

A model is stored as a Parquet table of parameters plus a JSON metadata file. The metadata is written last, so an
interrupted save is never mistaken for a complete model. Saving never overwrites: the folder must not already exist.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohort_courier.errors import SettingsError
from cohort_courier.llm.language_id import LanguageModels
from cohort_courier.llm.quality_classifier import HashingFeaturiser, QualityModel
from cohort_courier.sources.storage import Storage

_QUALITY_METADATA_FILE = "_quality_model.json"
_LANGUAGE_METADATA_FILE = "_language_models.json"


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save the model's non-zero weights as (slot, weight) rows."""
    indices = np.flatnonzero(model.weights)
    weights_df = spark.createDataFrame(
        pa.table({"slot": indices, "weight": model.weights[indices]})
    )
    _save(weights_df, asdict(model.features), folder, _QUALITY_METADATA_FILE)


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load a model saved by `save_quality_model`, preserving its exact scores. Collects at most one row per slot."""
    featuriser = HashingFeaturiser(
        **_read_metadata(spark, folder, _QUALITY_METADATA_FILE)
    )
    indices, values = (
        column.to_numpy() for column in spark.read.parquet(folder).toArrow().columns
    )
    weights = np.zeros(featuriser.width, values.dtype)
    weights[indices] = values
    return QualityModel(featuriser, weights)


def save_language_models(models: LanguageModels, folder: str) -> None:
    """Save the model terms and calibration parameters. The terms are written by the executors."""
    metadata = {name: value for name, value in vars(models).items() if name != "terms"}
    _save(models.terms, metadata, folder, _LANGUAGE_METADATA_FILE)


def load_language_models(spark: SparkSession, folder: str) -> LanguageModels:
    """Load models saved by `save_language_models`. The terms are read lazily when the models are applied."""
    metadata = _read_metadata(spark, folder, _LANGUAGE_METADATA_FILE)
    metadata |= {name: tuple(metadata[name]) for name in ("languages", "ceilings")}
    return LanguageModels(terms=spark.read.parquet(folder), **metadata)


def _save(params_df: DataFrame, metadata: dict, folder: str, filename: str) -> None:
    params_df.write.parquet(folder)
    Storage(params_df.sparkSession).write_text(
        f"{folder}/{filename}", json.dumps(metadata)
    )


def _read_metadata(spark: SparkSession, folder: str, filename: str) -> dict:
    text = Storage(spark).read_text(f"{folder}/{filename}")
    if text is None:
        raise SettingsError(
            f"{folder} holds no finished model of this kind: {filename} is missing"
        )
    return json.loads(text)
