"""Sparse suffix arrays that find every repeated window of a fixed length. This is the work inside tasks.

Each window picks one place within itself by its content alone (the mod-minimizer of Groot Koerkamp and Pibiri,
2024), and only the suffixes at picked places are sorted: one in 16 for windows of 50 bytes. Equal windows pick the
same place, so their suffixes share a long *key* and lie together in the array.

An *entry* holds its suffix as far as any such window can reach, and then the bytes just before the suffix. Sorted
entries are thus a suffix array that carries its own text, and two arrays are merged and compared in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cohort_courier.llm.kernels import run_start_mask

# Sentinel for positions outside a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_HASH_MULTIPLIER = np.uint64(0x9E37_79B9_7F4A_7C15)
_POSITION_BITS = 16
_WINDOWS_PER_CHUNK = 1 << 15
_ENTRIES_PER_CHUNK = 300_000


class Suffixes(NamedTuple):
    """Entries as rows of bytes, each with its document id and the offset of its suffix in that document."""

    entries: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class SuffixSampling:
    """The suffix sampling scheme and entry layout for a given window length."""

    window: int

    def __post_init__(self) -> None:
        if not 8 <= self.window <= 1024:
            raise ValueError("a window must have between 8 and 1024 bytes")

    @property
    def reach(self) -> int:
        """The maximum offset of a sampled suffix from the start of its window."""
        return (self.window - 3) // 2 - 1

    @property
    def key(self) -> int:
        return self.window - self.reach

    @property
    def width(self) -> int:
        return self.window + self.reach

    def suffixes(
        self, doc_ids: np.ndarray, texts: Sequence[bytes]
    ) -> Iterator[Suffixes]:
        """Yield the sampled suffixes of the texts in chunks of bounded size."""
        padding = bytes([PADDING_BYTE]) * self.window
        data = np.frombuffer(padding.join([b"", *texts, padding]), np.uint8)
        lengths = np.array([len(text) for text in texts])
        starts = (lengths + self.window).cumsum() - lengths
        positions = self._picked_places(data)
        doc_indices = (np.searchsorted(starts, positions, side="right") - 1).clip(min=0)
        offsets = positions - starts[doc_indices]
        doc_lengths = lengths[doc_indices]
        valid_indices = np.flatnonzero(
            (offsets >= 0)
            & (offsets + self.key <= doc_lengths)
            & (doc_lengths >= self.window)
        )
        for chunk_start in range(0, len(valid_indices), _ENTRIES_PER_CHUNK):
            chunk = valid_indices[chunk_start : chunk_start + _ENTRIES_PER_CHUNK]
            contexts = sliding_window_view(data, self.width)[
                positions[chunk] - self.reach
            ]
            yield Suffixes(
                np.roll(contexts, -self.reach, axis=1),
                doc_ids[doc_indices[chunk]],
                offsets[chunk],
            )

    def one_per_window(self, suffixes: Suffixes) -> Iterator[Suffixes]:
        """Expand the entries into one entry per complete window, aligned to the start of that window."""
        contexts = self.in_text_order(suffixes.entries)
        is_complete = self.whole_windows(suffixes.entries)
        for shift, row_mask in enumerate(is_complete.T):
            entries = np.full((row_mask.sum(), self.width), PADDING_BYTE, np.uint8)
            entries[:, : self.window] = contexts[row_mask, shift : shift + self.window]
            yield Suffixes(
                entries,
                suffixes.doc_ids[row_mask],
                suffixes.places[row_mask] + shift - self.reach,
            )

    def in_text_order(self, entries: np.ndarray) -> np.ndarray:
        return np.roll(entries, self.reach, axis=1)

    def whole_windows(self, entries: np.ndarray) -> np.ndarray:
        """Return a mask over each entry's reach + 1 windows, left to right, marking those fully inside the text."""
        right_padding = (entries[:, self.key : self.window] == PADDING_BYTE).sum(
            axis=1, keepdims=True
        )
        left_padding = (entries[:, self.window :] == PADDING_BYTE).sum(
            axis=1, keepdims=True
        )
        shifts = np.arange(self.reach + 1)
        return (shifts >= left_padding) & (shifts <= self.reach - right_padding)

    def covered(self, window_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop of each entry's marked windows relative to its suffix, or (0, 0) if there are none.

        Every window of an entry contains its key, so their union is one contiguous span.
        """
        has_window = window_mask.any(axis=1)
        return (window_mask.argmax(axis=1) - self.reach) * has_window, (
            self.window - window_mask[:, ::-1].argmax(axis=1)
        ) * has_window

    def _picked_places(self, data: np.ndarray) -> np.ndarray:
        """Return the sampled positions. Each window selects the offset of its lowest-hash n-gram, modulo reach + 1."""
        period = self.reach + 1
        ngram_size = self.window + 1 - 2 * period
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        is_sampled = np.zeros(len(data), bool)
        for chunk_start in range(0, len(words) - 2 * period + 1, _WINDOWS_PER_CHUNK):
            hashes = (
                (
                    words[
                        chunk_start : chunk_start + _WINDOWS_PER_CHUNK + 2 * period - 1
                    ]
                    & (256**ngram_size - 1)
                )
                + 1
            ) * _HASH_MULTIPLIER
            minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            span = 1
            while step := min(span, 2 * period - span):
                minima = np.minimum(minima[:-step], minima[step:])
                span = span + step
            positions = minima.astype(np.uint16)
            positions -= (
                positions - np.arange(len(positions), dtype=np.uint16) >= period
            ) * np.uint16(period)
            is_sampled[chunk_start:][positions[run_start_mask(positions)]] = True
        return np.flatnonzero(is_sampled)


class MergeScan:
    """A new batch's suffix array, merged with the arrays of earlier batches."""

    def __init__(
        self,
        sampling: SuffixSampling,
        levels: Sequence[np.ndarray],
        entries: np.ndarray,
    ) -> None:
        """Merge the batch's `entries`, in any order, with `levels`, which must be sorted and disjoint."""
        self._sampling = sampling
        self._level_count = len(levels)
        suffix_array, ranks = np.unique(_as_byte_strings(entries), return_inverse=True)
        arrays = [*map(_as_byte_strings, levels), suffix_array]
        combined = np.concatenate(arrays)
        # NumPy's stable sort detects presorted runs and only has to merge them.
        order = combined.argsort(kind="stable")
        merged = combined[order].view(np.uint8).reshape(-1, sampling.width)
        is_first = run_start_mask(_as_byte_strings(merged))
        merged_ranks = np.empty(len(order), np.int64)
        merged_ranks[order] = is_first.cumsum() - 1

        self._entries = merged[is_first]
        self._origins = np.arange(len(arrays)).repeat([len(array) for array in arrays])[
            order[is_first]
        ]
        self._ranks = merged_ranks[len(combined) - len(suffix_array) :][ranks]

    def merged_with_last(self, levels: int) -> np.ndarray:
        """Return the suffix array of the batch and the last `levels` levels, excluding entries in any older level."""
        return self._entries[self._origins >= self._level_count - levels]

    def repeats(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each batch entry's span of windows that also occur in a level or under a smaller doc_id."""
        sampling = self._sampling
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
        min_doc_ranks = np.where(self._origins < self._level_count, -1, len(doc_ranks))
        np.minimum.at(min_doc_ranks, self._ranks, doc_ranks)

        # Partial matches, where only some windows are equal, can only occur between entries with the same key.
        key_groups = (
            run_start_mask(_as_byte_strings(self._entries[:, : sampling.key])).cumsum()
            - 1
        )
        is_shared_group = (np.bincount(key_groups) > 1) & (
            np.bincount(key_groups, min_doc_ranks >= 0) > 0
        )
        has_shared_key = is_shared_group[key_groups]
        window_min_ranks = self._oldest_by_window(
            self._entries[has_shared_key], min_doc_ranks[has_shared_key]
        )

        candidates = np.flatnonzero(
            has_shared_key[self._ranks] | (min_doc_ranks[self._ranks] < doc_ranks)
        )
        entry_ranks = self._ranks[candidates]
        is_repeated = sampling.whole_windows(self._entries[entry_ranks])
        partial_mask = has_shared_key[entry_ranks]
        is_repeated[partial_mask] &= (
            window_min_ranks[(has_shared_key.cumsum() - 1)[entry_ranks[partial_mask]]]
            < doc_ranks[candidates[partial_mask], None]
        )
        starts, stops = np.zeros((2, len(doc_ranks)), np.int64)
        starts[candidates], stops[candidates] = sampling.covered(is_repeated)
        return starts, stops

    def _oldest_by_window(
        self, entries: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return, per entry and window, the minimum document rank among entries with the same bytes at that offset."""
        contexts = self._sampling.in_text_order(entries)
        window = self._sampling.window
        min_doc_ranks = np.empty((len(entries), self._sampling.reach + 1), np.int32)
        for shift in range(min_doc_ranks.shape[1]):
            min_doc_ranks[:, shift] = min_per_group(
                factorise_rows(contexts[:, shift : shift + window]), doc_ranks
            )
        return min_doc_ranks


def factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Return a group id for each row of bytes. Two rows share an id if and only if they are equal."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]),
        len(rows),
        [None, pa.py_buffer(_as_byte_strings(rows))],
    )
    return values.dictionary_encode().indices.to_numpy()


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each value, given `group_ids` from `factorise_rows`."""
    minima = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row of bytes. Hashes are only used for routing; matching compares bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for word in padded.view("<u8").T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes >> 1).view(np.int64)


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.StructArray:
    """Merge overlapping or adjacent spans within each document and return them as (doc_id, start, stop)."""
    order = np.lexsort([starts, doc_ids])
    doc_ids = doc_ids[order]
    starts = starts[order]
    stops = stops[order]
    # Offset each document past the end of the previous one, so a single running maximum works across documents.
    doc_offsets = run_start_mask(doc_ids).cumsum() << 32
    running_max = np.maximum.accumulate(stops + doc_offsets)
    group_starts = np.flatnonzero(
        starts + doc_offsets > np.append(-1, running_max[:-1])
    )
    columns = [
        doc_ids[group_starts],
        starts[group_starts].astype(np.int32),
        np.maximum.reduceat(stops, group_starts).astype(np.int32),
    ]
    return pa.StructArray.from_arrays(columns, ["doc_id", "start", "stop"])


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
