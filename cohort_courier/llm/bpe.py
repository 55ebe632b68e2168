"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_courier.llm.kernels import (
    make_arrow_udf,
    cut,
    to_bytes_and_offsets,
    map_texts,
    iter_slices,
    sanitised_text,
    with_struct_fields,
)
from cohort_courier.llm.prefix_table import (
    PrefixTable,
    Vocabulary,
    common_prefix_length,
)
from cohort_courier.llm.tokenizer_files import read_tokenizer_file
from cohort_courier.llm.word_memo import SPLIT_PATTERN, WordCache

_ID_BYTES = 4
# There is always a token boundary between a visible ASCII character and a following space, regardless of context.
_NEXT_SEAM = regex.compile(rb"[!-~] ")
_LAST_SEAM = regex.compile(rb"(?r)[!-~] ")


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a rank file in the tiktoken format."""
    return Vocabulary.from_rank_file(read_tokenizer_file(spark, path))


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize the documents into `token_ids`, replacing any existing column with that name.

    Each match of SPLIT_PATTERN is encoded separately, with no special tokens. Null or empty text produces no
    tokens. Runtime is linear in text length, even for a single very long word. Rows are encoded independently, so
    duplicate rows and null ids need no special handling. Empty input produces an empty result.

    If `verify` is true, the ids are also decoded, and the job fails unless every text round-trips.
    """
    encoder = Encoder(vocabulary, split_pattern())
    decoder = Decoder(vocabulary)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        if not decoder(ids).equals(texts.cast(pa.binary())):
            raise ValueError("some tokens do not decode to their text")
        return ids

    return docs_df.withColumn(
        "token_ids", map_texts(encode_and_verify if verify else encoder, "array<int>")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` to bytes in `decoded`, which is null if the array is null or has a null or unknown id."""
    decode_udf = make_arrow_udf(Decoder(vocabulary), "binary")
    return encoded_df.withColumn(
        "decoded", decode_udf(col("token_ids").cast("array<long>"))
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode_documents` followed by `decode_documents` in one Python UDF instead of two."""
    encoder = Encoder(vocabulary, split_pattern())
    decoder = Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    return with_struct_fields(
        docs_df, map_texts(round_trip, "token_ids array<int>, decoded binary")
    )


def reencode_documents(edited_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Incrementally update the `token_ids` from `encode_documents` after `text` has been appended to or edited.

    The result matches a full re-encode, but only the span from the first change to the last is encoded, plus one
    word on either side. Rows with null or unknown ids are re-encoded in full.
    """
    kernel = partial(
        _reencode, Encoder(vocabulary, split_pattern()), Decoder(vocabulary)
    )
    return edited_df.withColumn(
        "token_ids", make_arrow_udf(kernel, "array<int>")("token_ids", sanitised_text())
    )


@cache
def split_pattern() -> regex.Pattern:
    """Compile SPLIT_PATTERN, restricting its letter and number classes to those that tiktoken supports.

    The two regex engines use different Unicode versions. Models are served with tiktoken, so it is probed to find
    the characters its Unicode version lacks. It is not used for the encoding itself.
    """
    letter_or_number = r"[\p{L}\p{N}]"
    chars = regex.findall(
        letter_or_number,
        "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000)))),
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "sieve", pat_str=letter_or_number, mergeable_ranks=ranks, special_tokens={}
    )
    unsupported_chars = sorted(
        set(chars) - set(probe.decode(probe.encode_ordinary("".join(chars))))
    )
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(unsupported_chars), lambda pair: ord(pair[1]) - pair[0]
        )
    )
    excluded_ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    pattern = SPLIT_PATTERN
    if excluded_ranges:
        # Put ASCII first in each class as a fast path, so most characters skip the long list of ranges.
        for char_class, ascii_range in ((r"\p{L}", "a-zA-Z"), (r"\p{N}", "0-9")):
            pattern = pattern.replace(
                char_class, f"[{ascii_range}[{char_class}--[{excluded_ranges}]]]"
            )
    return regex.compile(pattern, regex.VERSION1)


class Encoder:
    """Encodes batches of texts. Uncached words are sorted, so each reuses most of the previous word's prefix table."""

    def __init__(self, vocabulary: Vocabulary, pattern: regex.Pattern) -> None:
        self._table = PrefixTable(vocabulary)
        self._pattern = pattern
        self._memo = WordCache(self._packed_ids)

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded_words, word_idx, row_offsets = self._memo.look_up(texts)
        packed_ids, word_offsets = to_bytes_and_offsets(
            pa.array(encoded_words, pa.large_binary()).take(word_idx)
        )
        return pa.ListArray.from_arrays(
            word_offsets[row_offsets] // _ID_BYTES, packed_ids.view(np.int32)
        )

    def _packed_ids(self, words: list[bytes]) -> Iterator[bytes]:
        table = self._table
        pretokenize = self._pattern.findall
        for word in words:
            ids = []
            for piece in pretokenize(word.decode()):
                table.move_to(piece.encode())
                ids += table.tokens()
            yield array("i", ids).tobytes()


class Decoder:
    """Decodes batches of token id lists to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = pa.array([None, *vocabulary.tokens, None], pa.large_binary())
        self.lengths = np.array([len(token or b"") for token in vocabulary.tokens])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(ids.clip(-1, len(self._tokens) - 2) + 1)
        data, token_offsets = to_bytes_and_offsets(tokens)
        row_offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_valid = pc.and_(
            id_lists.is_valid(), np.diff(np.searchsorted(unknown_idx, row_offsets)) == 0
        )
        return pc.if_else(is_valid, cut(data, token_offsets[row_offsets]), None).cast(
            pa.binary()
        )


def _reencode(
    encode: Encoder, decode: Decoder, id_lists: pa.Array, texts: pa.Array
) -> pa.Array:
    updated_ids = []
    for chunk in iter_slices(texts):
        prefix_ids, changed_spans, suffix_ids = [], [], []
        for id_list, old, new in zip(
            id_lists[chunk],
            decode(id_lists[chunk]),
            texts[chunk].cast(pa.binary()).to_pylist(),
        ):
            ids, old = (
                (id_list.values.to_numpy(), old.as_py())
                if old.is_valid
                else (np.empty(0, np.int32), b"")
            )
            prefix_len, suffix_len = _unchanged_affix_lengths(old, new)
            token_ends = decode.lengths[ids].cumsum()
            prefix_ids.append(ids[token_ends <= prefix_len])
            changed_spans.append(new[prefix_len : len(new) - suffix_len])
            suffix_ids.append(ids[token_ends > len(old) - suffix_len])
        changed_ids = encode(pa.array(changed_spans, pa.binary())).to_numpy(
            zero_copy_only=False
        )
        updated_ids += (
            np.concatenate(parts, dtype=np.int32)
            for parts in zip(prefix_ids, changed_ids, suffix_ids)
        )
    return pa.array(updated_ids, pa.list_(pa.int32()))


def _unchanged_affix_lengths(old: bytes, new: bytes) -> tuple[int, int]:
    """Return the byte lengths of the prefix and suffix that are guaranteed to tokenize identically in both texts."""
    prefix_len = common_prefix_length(old, new)
    suffix_len = common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    left_match = _LAST_SEAM.search(new, 0, prefix_len)
    right_match = _NEXT_SEAM.search(new, len(new) - suffix_len)
    return left_match.start() + 1 if left_match else 0, (
        len(new) - right_match.start() - 1 if right_match else 0
    )
