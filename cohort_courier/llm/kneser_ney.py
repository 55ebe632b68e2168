"""Interpolated Kneser-Ney character models, counted and smoothed in Spark and queried through sorted hash arrays.

    P(c | context) = (count(context c) - D) / count(context) + reserve(context) * P(c | shorter context)

`reserve` is the backoff weight. Lower orders use continuation counts: the number of distinct characters preceding the
n-gram. The log of this recursion telescopes into a sum with one term per known context and one per known n-gram
ending at c. A model is therefore a table of additive terms, and can be applied in as many shards as its size requires.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    length,
    lit,
    try_divide,
)

from cohort_courier.llm.kernels import make_arrow_udf, iter_slices, sanitised_text
from cohort_courier.operators.lookup import Lookup
from cohort_courier.session import map_batches
from cohort_courier.sources.workspace import materialise

# Unigrams back off to a uniform distribution over all Unicode code points.
CODE_POINTS = 0x110000
UNIFORM_BITS = math.log2(CODE_POINTS)

_SPACE = ord(" ")
_HASH_BASE = 0x9E37_79B9_7F4A_7C15
_STRETCH_CHARACTERS = 1_000_000


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams: `distinct` holds rows of code points, and `sequence` indexes them in text order."""

    distinct: np.ndarray
    sequence: np.ndarray
    per_text: np.ndarray


def iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, Ngrams]]:
    """Yield (row indices, n-grams) for all texts. Long texts are split into chunks."""
    strings = texts.to_pylist()
    is_long = np.array([len(text) > _STRETCH_CHARACTERS for text in strings], bool)
    if len(rows := np.flatnonzero(~is_long)):
        yield rows, extract_ngrams([strings[row] for row in rows], order)
    for row in np.flatnonzero(is_long):
        context = ""
        for chunk in re.finditer(rf"(?s).{{1,{_STRETCH_CHARACTERS}}}\S*", strings[row]):
            # Prepend the previous chunk's normalised suffix as context, without counting its n-grams twice.
            distinct, sequence, per_text = extract_ngrams([context + chunk[0]], order)
            if len(sequence) > len(context):
                yield np.array([row]), Ngrams(
                    distinct, sequence[len(context) :], per_text - len(context)
                )
                context = "".join(map(chr, distinct[sequence[-1], 1:])).lstrip()


def extract_ngrams(strings: Sequence[str], order: int) -> Ngrams:
    """Extract one n-gram per character of the normalised texts, left-padding each text with spaces.

    Normalisation lowercases letters, keeps combining marks, and ends each run of them with a single space.
    """
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    fold_table = np.bincount(code_points).astype(bool).astype(np.uint32)
    alphabet = np.flatnonzero(fold_table)
    fold_table[alphabet] = [_fold_character(chr(code_point)) for code_point in alphabet]
    characters = fold_table[code_points]
    keep_mask = _collapse_spaces_mask(characters)
    per_text = np.add.reduceat(
        keep_mask,
        np.cumsum([0, *(len(text) + 1 for text in strings[:-1])]),
        dtype=np.int64,
    )
    padded = np.insert(
        characters[keep_mask], np.append(0, per_text.cumsum()).repeat(order - 1), _SPACE
    )

    windows = sliding_window_view(padded, order)
    positions = np.flatnonzero(_collapse_spaces_mask(padded)[order - 1 :])
    sequence, keys = pd.factorize(_hash(windows)[positions], size_hint=1 << 16)
    distinct_positions = np.empty(len(keys), np.int64)
    distinct_positions[sequence] = positions
    return Ngrams(windows[distinct_positions], sequence, per_text)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in (model, text) rows, returning the frequency `n` of each `gram` per model."""
    texts_df = docs.select(col("model").cast("int"), sanitised_text().alias("text"))
    counts_df = map_batches(
        texts_df,
        partial(_count_ngrams_in_batches, order),
        "model int, gram string, n long",
    )
    return counts_df.groupBy("model", "gram").agg(F.sum("n").alias("n"))


def compute_smoothed_terms(counts: DataFrame, order: int) -> DataFrame:
    """Compute each model's terms (hash `key`, additive log2 score `bits`) from materialised highest-order counts."""
    levels = [counts]
    for _ in range(order - 1):
        levels.append(
            levels[-1]
            .groupBy("model", expr("substr(gram, 2) AS gram"))
            .agg(count("*").alias("n"))
        )
    ngrams_df = materialise(
        reduce(DataFrame.unionByName, levels).withColumn("size", length("gram")),
        "ngrams",
    )

    singletons = count_if(col("n") == 1)
    doubletons = count_if(col("n") == 2)
    discount = least(
        greatest(try_divide(singletons, singletons + 2 * doubletons), lit(0.1)),
        lit(0.9),
    )
    discounts = Lookup.stored(
        ngrams_df.groupBy("model", "size").agg(discount.alias("discount")),
        "model",
        "size",
    )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("model", "context")
    total = F.sum("n").over(context_window)
    num_successors = count("*").over(context_window)
    weights = {
        "own": (col("n") - col("discount")) / total,
        "reserve": col("discount") * num_successors / total,
    }
    with_context_df = discounts.attach(ngrams_df).withColumn(
        "context", expr("left(gram, size - 1)")
    )
    ngrams_df = materialise(with_context_df.withColumns(weights), "shares")

    levels = [ngrams_df.where("size = 1").withColumn("lower", lit(1 / CODE_POINTS))]
    for size in range(2, order + 1):
        lower_order_df = levels[-1].selectExpr(
            "model", "gram AS tail", "own + reserve * lower AS lower"
        )
        level_df = ngrams_df.where(col("size") == size).withColumn(
            "tail", expr("substr(gram, 2)")
        )
        levels.append(level_df.join(lower_order_df, ["model", "tail"]).drop("tail"))
    ngram_terms_df = reduce(DataFrame.unionByName, levels).selectExpr(
        "model",
        "gram",
        "false AS is_context",
        "log2(1 + own / (reserve * lower)) AS bits",
    )
    backoff_terms_df = ngrams_df.selectExpr(
        "model", "context", "true", "log2(reserve)"
    ).distinct()
    key = make_arrow_udf(partial(_hash_terms, order), "long")("gram", "is_context")
    return ngram_terms_df.union(backoff_terms_df).select(
        "model", key.alias("key"), col("bits").cast("float")
    )


class HashArrays:
    """In-memory term lookup, with a sorted array of keys and a parallel array of log2 scores for each model."""

    def __init__(self, terms: pa.Table, models: Sequence[int], order: int) -> None:
        terms = terms.sort_by([("model", "ascending"), ("key", "ascending")])
        model_ids, keys, bits = (
            terms[name].to_numpy() for name in ("model", "key", "bits")
        )
        model_slices = (
            slice(*np.searchsorted(model_ids, [model, model + 1])) for model in models
        )
        self._arrays = [
            (keys[model_slice], bits[model_slice]) for model_slice in model_slices
        ]
        self._order = order

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's character count (`characters`) and its sum of terms under each model (`bits`)."""
        char_counts = np.zeros(len(texts), np.int64)
        scores = np.zeros((len(texts), len(self._arrays)))
        for rows, grams in iter_ngram_chunks(texts, self._order):
            char_counts[rows] += grams.per_text
            has_ngrams = grams.per_text > 0
            starts = (grams.per_text.cumsum() - grams.per_text)[has_ngrams]
            for model, bits in enumerate(self.bits_of(grams.distinct)):
                scores[rows[has_ngrams], model] += np.add.reduceat(
                    bits[grams.sequence], starts
                )
        model_scores = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self._arrays), scores.ravel()
        )
        return pa.StructArray.from_arrays(
            [char_counts, model_scores], ["characters", "bits"]
        )

    def bits_of(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per model, the log2 likelihood ratio of each n-gram's last character against a uniform baseline."""
        suffix_keys = [_hash(grams[:, start:]) for start in range(self._order)]
        context_keys = [~_hash(grams[:, start:-1]) for start in range(self._order)]
        query_keys, inverse = np.unique(
            np.concatenate(suffix_keys + context_keys), return_inverse=True
        )
        for keys, bits in self._arrays:
            matched_bits = np.zeros(len(query_keys))
            if len(keys):
                positions = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
                matched_bits += np.where(
                    keys[positions] == query_keys, bits[positions], 0
                )
            yield matched_bits[inverse].reshape(2 * self._order, -1).sum(axis=0)


def _fold_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _collapse_spaces_mask(characters: np.ndarray) -> np.ndarray:
    is_non_space = characters != _SPACE
    return is_non_space | np.append(False, is_non_space[:-1])


def _hash(grams: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each row of code points. Trailing zeros don't affect the hash."""
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T[::-1]:
        hashes += column
        hashes *= _HASH_BASE
    return hashes.view(np.int64)


def _hash_terms(order: int, grams: pa.Array, is_context: pa.Array) -> pa.Array:
    hashes = _hash(
        np.array(grams.to_pylist(), f"U{order}").view(np.uint32).reshape(-1, order)
    )
    return pa.array(
        np.where(is_context.to_numpy(zero_copy_only=False), ~hashes, hashes)
    )


def _count_ngrams_in_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        models = batch["model"].to_numpy()
        for model in np.unique(models):
            texts = batch["text"].filter(models == model)
            for _, grams in chain.from_iterable(
                iter_ngram_chunks(texts[rows], order) for rows in iter_slices(texts)
            ):
                strings = pa.array(
                    grams.distinct.view(f"U{order}").ravel().tolist(), pa.string()
                )
                counts = np.bincount(grams.sequence, minlength=len(strings))
                counts_batch = pa.record_batch(
                    {"model": np.full(len(counts), model), "gram": strings, "n": counts}
                )
                yield counts_batch.filter(counts > 0)
