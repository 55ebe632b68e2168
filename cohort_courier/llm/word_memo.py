"""Per-task cache that tokenizes each distinct word once, for tokenizers that pre-tokenize with SPLIT_PATTERN."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable
from itertools import filterfalse
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa

from cohort_courier.llm.kernels import cut, to_bytes_and_offsets

# Pre-tokenization regex used to train GPT-2-style byte-level BPE vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_BYTES = 80 << 20
_BYTES_PER_ENTRY = 120
_ALPHANUMERIC = digits + ascii_letters
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_POSSIBLE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class WordCache:
    """Memoizes `compute` per word, clearing the cache when its estimated size exceeds `max_bytes`.

    Text is split between a visible character and a space or newline, between an ASCII alphanumeric and ASCII
    punctuation, and after a single newline. No SPLIT_PATTERN match crosses these boundaries or depends on text
    beyond them, so tokenizing word by word gives the same tokens. Text is never split before `joining` punctuation.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        joining: str = "",
        max_bytes: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._can_end = _byte_flags(_ALPHANUMERIC + punctuation, _ALPHANUMERIC)
        self._can_start = _byte_flags(" \n", set(punctuation) - set(joining))
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def look_up(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the values of the distinct words, each word's index into them, and each text's word offsets.

        Cache misses are passed to `compute` in sorted order.
        """
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = cut(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            self._values(distinct_words),
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the byte offsets that are word boundaries."""
        can_end = self._can_end[data]
        non_ascii_indices = np.flatnonzero(data > 0x7F)
        can_end[non_ascii_indices] = ~np.isin(
            data[non_ascii_indices - 1], _POSSIBLE_WHITESPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_end[:-1] & self._can_start[data[1:]]
        line_starts = np.flatnonzero(is_boundary[:-2] & (data[:-1] == ord("\n"))) + 1
        is_boundary[line_starts] = self._can_end[data[line_starts]]
        return is_boundary

    def _values(self, words: list[bytes]) -> list:
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        cache = self._known
        misses = sorted(filterfalse(cache.__contains__, words))
        cache.update(zip(misses, self._compute(misses), strict=True))
        self._bytes += _BYTES_PER_ENTRY * len(misses) + 3 * sum(map(len, misses))
        return list(map(cache.__getitem__, words))


def _byte_flags(*char_sets: Container[str]) -> np.ndarray:
    """Build a lookup table that maps each byte to a bitmask of the character sets containing it."""
    return np.array(
        [
            sum((chr(b) in chars) << bit for bit, chars in enumerate(char_sets))
            for b in range(256)
        ],
        "u1",
    )
