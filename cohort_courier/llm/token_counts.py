"""Cached token counting, so that each distinct text is tokenized only once per tokenizer.

The cache is a Parquet table of (tokenizer_digest, run, content_digest, n_tokens), partitioned by the first two
columns. Each run appends its own partition, so concurrent writes do not conflict. Changing the vocabulary or library
version changes the digest, so stale counts are never reused.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, struct, unhex
from pyspark.sql.types import StructType

from cohort_courier.errors import SettingsError
from cohort_courier.llm.kernels import map_texts, iter_slices, sanitised_text
from cohort_courier.llm.selection import select_one_row_per_key
from cohort_courier.llm.tokenizer_files import read_tokenizer_file
from cohort_courier.llm.word_memo import WordCache
from cohort_courier.operators.lookup import Lookup
from cohort_courier.sources.workspace import (
    WriteCounter,
    materialise,
    store,
    read_or_empty,
)

_CACHE_SCHEMA = "content_digest binary, n_tokens long, run string"
# Keep batches small, because the tokenizer libraries allocate a large object per input and per token.
_WORDS_PER_BATCH = 4096
_BYTES_PER_BATCH = 256 << 10


@dataclass(frozen=True)
class TokenCounter:
    """A token counting function, with a digest of everything that affects its results."""

    count: Callable[[pa.Array], pa.Array]
    digest: str

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> TokenCounter:
        """Load a counter backed by `tokenizers` for a .json file, or `sentencepiece` for a .model file.

        No BOS, EOS or other special tokens are added, and there is no truncation or padding. Special token strings
        that appear in a text get the library's default handling.
        """
        backends = {
            "json": ("tokenizers", _HuggingFaceCounter),
            "model": ("sentencepiece", _SentencePieceCounter),
        }
        if (extension := path.rpartition(".")[2]) not in backends:
            raise SettingsError(f"{path} is neither a .json nor a .model tokenizer")
        library, counter_cls = backends[extension]
        content = read_tokenizer_file(spark, path)
        return cls(
            counter_cls(content),
            hashlib.sha256(
                f"{library} {version(library)}\n".encode() + content
            ).hexdigest(),
        )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_folder: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row. Cache misses are counted and appended to the cache.

    The digest and both counts are computed on the full text as valid UTF-8, with null treated as empty, after the
    optional `normalise`. No other normalisation is applied, since even a single space can change a count.

    Duplicate rows and rows with a null id each get a result. Other columns are ignored, and empty input gives an
    empty result. Duplicate cache entries from retried or concurrent runs are harmless.
    """
    content_df = docs.select(
        "doc_id",
        (normalise(sanitised_text()) if normalise else sanitised_text()).alias("text"),
    )
    content_df = content_df.withColumn("content_digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests_df = materialise(
        content_df.select("doc_id", "content_digest", n_bytes), "digests"
    )

    partition_path = f"{cache_folder}/tokenizer_digest={counter.digest}"
    cache_df = read_or_empty(
        docs.sparkSession, partition_path, StructType.fromDDL(_CACHE_SCHEMA)
    ).drop("run")
    joined_df = (
        _first_doc_per_digest(digests_df)
        .join(cache_df, "content_digest", "left")
        .dropDuplicates(["content_digest"])
    )
    miss_counter = WriteCounter(joined_df, "n_tokens IS NULL")
    distinct_df = materialise(miss_counter.rows, "distinct")
    counts_df = distinct_df.filter("n_tokens IS NOT NULL").select(
        "content_digest", "n_tokens"
    )
    if miss_counter.total:
        # Fetch each uncached text from a single document, to avoid grouping its duplicates or creating a hot key.
        join_key = struct("content_digest", "doc_id").alias("holder")
        misses_df = distinct_df.filter("n_tokens IS NULL").select(
            "doc_id", join_key, "n_rows"
        )
        texts_df = select_one_row_per_key(
            content_df.select("doc_id", join_key, "text"),
            misses_df,
            "holder",
            digests_df.select("*", join_key),
        )
        new_counts_df = texts_df.select(
            "holder.content_digest", map_texts(counter.count, "long").alias("n_tokens")
        )
        counts_df = counts_df.union(
            store(new_counts_df, f"{partition_path}/run={uuid.uuid4()}")
        )
    return (
        Lookup.stored(counts_df, "content_digest")
        .attach(digests_df)
        .drop("content_digest")
    )


def _first_doc_per_digest(digests_df: DataFrame) -> DataFrame:
    """Return each distinct digest with its smallest `doc_id` and the row count (`n_rows`) for that pair."""
    row_counts_df = digests_df.groupBy("content_digest", "doc_id").agg(
        F.count("*").alias("n_rows")
    )
    first_doc_df = row_counts_df.groupBy("content_digest").agg(
        F.min(struct("doc_id", "n_rows")).alias("first")
    )
    return first_doc_df.select("content_digest", "first.*")


class _HuggingFaceCounter:
    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._memo = (
            WordCache(self._count_words, joining=added_token_chars)
            if _has_additive_counts(json.loads(content))
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        # A task has one core, but by default the library starts a thread per machine core, each with its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._memo is None:
            chunk_counts = (
                self._count(texts[chunk].to_pylist())
                for chunk in iter_slices(texts, _BYTES_PER_BATCH)
            )
            return pa.array(
                [count for counts in chunk_counts for count in counts], pa.int64()
            )
        tokens_per_word, word_indices, bounds = self._memo.look_up(texts)
        return pa.array(
            np.diff(
                np.append(
                    0, np.array(tokens_per_word, np.int64)[word_indices].cumsum()
                )[bounds]
            )
        )

    def _count_words(self, words: list[bytes]) -> Iterator[int]:
        for start in range(0, len(words), _WORDS_PER_BATCH):
            yield from self._count(
                [word.decode() for word in words[start : start + _WORDS_PER_BATCH]]
            )

    def _count(self, texts: list[str]) -> Iterator[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )


class _SentencePieceCounter:
    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(self._processor.encode(text)) for text in texts.to_pylist()],
            pa.int64(),
        )


def _has_additive_counts(config: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex, so that per-word token counts can be summed."""

    def crosses_word_boundary(added_token: dict) -> bool:
        has_whitespace = any(map(str.isspace, added_token["content"]))
        return has_whitespace or any(
            map(added_token.get, ("lstrip", "rstrip", "single_word"))
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(map(crosses_word_boundary, config.get("added_tokens", [])))
    )
