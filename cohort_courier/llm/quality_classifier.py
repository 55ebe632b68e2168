"""Document quality scoring using logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (follow-the-regularised-leader; McMahan et al., 2013) with parameter mixing: Spark
partitions the examples into shards, each task trains on one shard starting from the shared state, and the resulting
deltas are averaged. Scoring needs no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from cohort_courier.llm.kernels import (
    cut,
    eager_shuffle_cleanup,
    to_bytes_and_offsets,
    map_groups,
    map_texts,
    run_start_mask,
    iter_slices,
    sanitised_text,
)
from cohort_courier.operators.lookup import Lookup
from cohort_courier.sources.workspace import WriteCounter, materialise, temporary_tables

_SLICE_BYTES = 2 << 20
# Each shard updates most features, so its deltas are shuffled as dense blocks.
_DELTA_SCHEMA = "block long, change binary"
_BLOCK_FLOATS = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
# The hashed features are followed by the intercept and one indicator per threshold, set when a text is below it.
_LENGTH_THRESHOLDS = (16, 64, 256, 1024, 4096)
_DIVERSITY_THRESHOLDS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
_FLAG_VALUE = 0.5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row. `slots` holds the column indices."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashingFeaturiser:
    """Hashes n-grams of up to `longest_ngram` words into sparse vectors with 2 ** `hash_bits` buckets.

    Case is preserved and each run of punctuation counts as a word, since both are strong quality signals. A feature's
    value is the square root of its relative frequency, which gives unit L2 norm regardless of text length. Indicator
    features capture what this normalisation removes: the n-gram count and the fraction of distinct n-grams.
    """

    hash_bits: int = 20
    longest_ngram: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.hash_bits <= 24 and self.longest_ngram >= 1):
            raise ValueError(
                "hash_bits must be between 1 and 24, and longest_ngram at least 1"
            )

    @property
    def width(self) -> int:
        return (
            2**self.hash_bits + 1 + len(_LENGTH_THRESHOLDS) + len(_DIVERSITY_THRESHOLDS)
        )

    def of(self, texts: pa.Array) -> SparseRows:
        packed_indices, counts = np.unique(self._ngram_cells(texts), return_counts=True)
        rows = packed_indices >> self.hash_bits
        slots = packed_indices & (2**self.hash_bits - 1)
        n_ngrams = np.bincount(rows, counts, len(texts))
        n_distinct = np.bincount(rows, minlength=len(texts))
        is_short = n_ngrams[:, None] < _LENGTH_THRESHOLDS
        is_repetitive = n_distinct[:, None] < n_ngrams[:, None] * _DIVERSITY_THRESHOLDS
        flag_rows, flag_indices = np.nonzero(
            np.column_stack([np.ones(len(texts), bool), is_short, is_repetitive])
        )
        row_ends = n_distinct.cumsum()[flag_rows]
        return SparseRows(
            np.insert(rows, row_ends, flag_rows),
            np.insert(slots, row_ends, 2**self.hash_bits + flag_indices).astype(
                np.int32
            ),
            np.insert(np.sqrt(counts / n_ngrams[rows]), row_ends, _FLAG_VALUE).astype(
                np.float32
            ),
        )

    def _ngram_cells(self, texts: pa.Array) -> np.ndarray:
        """Return each n-gram's row index and hash bucket, packed into one integer."""
        rows, word_hashes = _hash_words(texts)
        packed_indices = []
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for offset in range(self.longest_ngram):
            ngram_hashes = (ngram_hashes[:-1] ^ word_hashes[offset:]) * _HASH_MULTIPLIER
            slots = (ngram_hashes >> (64 - self.hash_bits)).view(np.int64)
            packed_indices.append(
                (rows[offset:] << self.hash_bits | slots)[
                    rows[offset:] == rows[: len(slots)]
                ]
            )
        return np.concatenate(packed_indices)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, sharding and FTRL hyperparameters for training the classifier.

    At most `max_examples` labelled documents are sampled by a hash of their id. They are partitioned into shards of
    about `shard_examples` rows, or fewer if a shard would exceed `shard_bytes` of text. Training runs `mixings` rounds
    of parameter averaging, with `passes` epochs per shard in each round. `alpha` and `beta` control the per-feature
    learning rate; `l1` keeps the weights sparse and `l2` keeps them small.
    """

    max_examples: int = 200_000
    shard_examples: int = 4000
    shard_bytes: int = 32 << 20
    mixings: int = 2
    passes: int = 3
    alpha: float = 4.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001
    seed: int = 0

    def shards(self, n_examples: int, text_bytes: int) -> int:
        n_shards = math.ceil(
            max(n_examples / self.shard_examples, text_bytes / self.shard_bytes)
        )
        return max(1, min(n_shards, n_examples))

    def weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss from the FTRL accumulators (z and n in the paper)."""
        soft_thresholded = linear_acc - linear_acc.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per feature. Its size is independent of the training data."""

    features: HashingFeaturiser
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, slots, values = self.features.of(texts)
        return pa.array(
            _sigmoid(np.bincount(rows, self.weights[slots] * values, len(texts)))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: HashingFeaturiser = HashingFeaturiser(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the documents that have a row in `labels` (doc_id, label 0 or 1).

    Rows with a null id or label, and labels with no matching document, are ignored. Multiple labels for a document
    are averaged, and each duplicate document row is a separate example. With no examples, every score is 0.5. The
    model does not depend on how the input is partitioned.
    """
    with temporary_tables(docs.sparkSession):
        texts = docs.select("doc_id", sanitised_text().alias("text"))
        # Materialise the sample so the corpus text is scanned once and every training pass reads this small table.
        byte_counter = WriteCounter(
            _sample_labels(docs, labels, training).attach(texts, "inner"),
            "octet_length(text)",
        )
        examples = materialise(byte_counter.rows, "examples")
        n_shards = training.shards(examples.count(), byte_counter.total)
        return QualityModel(
            features, _fit_weights(examples, n_shards, features, training)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `score` column with the model's predicted probability of label 1.

    The score depends only on the text, which is never truncated. Null text is treated as empty. Rows are scored
    independently, so duplicate rows and null ids have no effect. Empty input gives empty output.
    """
    return docs.withColumn("score", map_texts(model.scores, "double", _SLICE_BYTES))


def _sample_labels(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> Lookup:
    """Return `label` and `draw` (a seeded id hash) for the `max_examples` labelled documents with the lowest hashes."""
    valid_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .dropna()
        .join(docs, "doc_id", "left_semi")
    )
    label_counter = WriteCounter(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    )
    hashed_labels = materialise(label_counter.rows, "labels").withColumn(
        "draw", xxhash64(lit(training.seed), "doc_id")
    )
    # Hashes are uniform, so only about twice the sample size needs to reach the task that does the final sort.
    fraction = (2 * training.max_examples + 100) / max(label_counter.total, 1)
    candidates = hashed_labels.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    return Lookup.stored(
        candidates.orderBy("draw", "doc_id").limit(training.max_examples), "doc_id"
    )


def _fit_weights(
    examples: DataFrame,
    n_shards: int,
    features: HashingFeaturiser,
    training: TrainingConfig,
) -> np.ndarray:
    sharded_examples = examples.select(
        "text", "label", "draw", pmod("draw", lit(n_shards)).cast("int").alias("shard")
    )
    shard_groups = sharded_examples.repartitionById(n_shards, "shard").groupBy("shard")
    state = np.zeros((2, features.width), np.float32)
    for _ in range(training.mixings):
        train_shard = partial(_train_ftrl_shard, features, training, state.copy())
        with eager_shuffle_cleanup(examples.sparkSession):
            deltas = map_groups(shard_groups, train_shard, _DELTA_SCHEMA)
            summed_deltas = (
                map_groups(deltas.groupBy("block"), _sum_deltas, _DELTA_SCHEMA)
                .toArrow()
                .sort_by("block")
            )
        if len(summed_deltas):
            state += (
                _decode_floats(summed_deltas["change"]).reshape(state.shape) / n_shards
            )
    return training.weights(*state)


def _train_ftrl_shard(
    features: HashingFeaturiser,
    training: TrainingConfig,
    start: np.ndarray,
    shard: pa.Table,
) -> pa.Table:
    """Run online FTRL updates on one shard and return the accumulator deltas from the initial state `start`."""
    shard = shard.sort_by([("draw", "ascending"), ("text", "ascending")])
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_pylist()
    vectors = []
    for batch_slice in iter_slices(texts, _SLICE_BYTES):
        rows, slots, values = features.of(texts[batch_slice])
        row_starts = np.flatnonzero(run_start_mask(rows))[1:]
        vectors += zip(np.split(slots, row_starts), np.split(values, row_starts))

    linear_acc, squared_acc = state = start.copy()
    rng = np.random.default_rng(training.seed)
    for example_idx in np.concatenate(
        [rng.permutation(len(labels)) for _ in range(training.passes)]
    ):
        slots, values = vectors[example_idx]
        old_linear = linear_acc[slots]
        old_squared = squared_acc[slots]
        weights = training.weights(old_linear, old_squared)
        gradient = (_sigmoid(weights @ values) - labels[example_idx]) * values
        squared_acc[slots] = new_squared = old_squared + gradient**2
        linear_acc[slots] = (
            old_linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(old_squared)) / training.alpha * weights
        )
    blocks = np.array_split(
        (state - start).ravel(), math.ceil(state.size / _BLOCK_FLOATS)
    )
    return pa.table(
        {"block": range(len(blocks)), "change": [block.tobytes() for block in blocks]}
    )


def _sum_deltas(changes: pa.Table) -> pa.Table:
    total = (
        _decode_floats(changes["change"])
        .reshape(len(changes), -1)
        .sum(axis=0, dtype=np.float64)
    )
    return pa.table(
        {"block": changes["block"][:1], "change": [total.astype(np.float32).tobytes()]}
    )


def _decode_floats(blocks: pa.ChunkedArray) -> np.ndarray:
    return to_bytes_and_offsets(blocks.combine_chunks())[0].view(np.float32)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into words and return the row index and hash of each word, in order."""
    data, text_offsets = to_bytes_and_offsets(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != _SPACE
    words = cut(data, boundaries).filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    words_per_text = np.diff(np.searchsorted(boundaries[:-1][is_word], text_offsets))
    return (
        np.arange(len(texts)).repeat(words_per_text),
        hashes[words.indices.to_numpy()],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
