"""Byte-pair encoding (BPE) using dynamic programming over prefixes instead of applying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of its own bytes.
Dropping the last token of a valid encoding therefore leaves a valid encoding, and exactly one of the tokens that
end a prefix is compatible with the last token of the preceding bytes. Storing the last token of each prefix is
enough to reconstruct the encoding of any prefix.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 500_000


class Vocabulary:
    """BPE tokens and the merge rules derived from their ranks. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        token_to_id = {token: rank for token, rank in ranks.items() if len(token) == 1}
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            self.tokens[rank] = token
            if len(token) > 1:
                pairs = (
                    (token_to_id.get(token[:split]), token_to_id.get(token[split:]))
                    for split in range(1, len(token))
                )
                merge_pair = next(
                    (
                        pair
                        for pair in pairs
                        if None not in pair and self.can_follow(*pair)
                    ),
                    None,
                )
                if merge_pair is None:
                    raise ValueError(
                        f"token {rank} is not a merge of two earlier tokens"
                    )
                self._halves[rank], self._merges[merge_pair], token_to_id[token] = (
                    merge_pair,
                    rank,
                    rank,
                )
        # Index every token suffix so that a backward scan through a text knows when to stop.
        self.endings = {
            token[start:]: _NO_TOKEN
            for token in token_to_id
            for start in range(1, len(token))
        } | token_to_id

    @classmethod
    def from_rank_file(cls, content: bytes) -> Vocabulary:
        """Parse a rank file with one base64-encoded token and its rank per line."""
        entries = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of `left` and `right` encode to exactly these two tokens.

        Undoes their merges in reverse order. At each step, the two tokens at the boundary must not have a merge
        that takes priority over the one just undone. For equal ranks, the leftmost merge takes priority.
        """
        merge_pairs, rank_limit = self._halves, math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if right in merge_pairs and (right >= left or left not in merge_pairs):
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False


class PrefixTable:
    """The last token of every prefix of `data` (a single piece of text), updated incrementally on appends and edits."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.data = b""
        self._last = [_NO_TOKEN]
        self._vocabulary = vocabulary
        self._lengths = [len(token or b"") for token in vocabulary.tokens]
        self._longest = max(self._lengths)
        self._verdicts: dict[int, bool] = {}

    def tokens(self) -> list[int]:
        """Return the token ids for `data` by backtracking through the table."""
        token_ids, end = [], len(self.data)
        while end:
            token_ids.append(token := self._last[end])
            end -= self._lengths[token]
        return token_ids[::-1]

    def append(self, chunk: bytes) -> None:
        """Append bytes and extend the table. Existing entries are unchanged."""
        data = self.data = self.data + chunk
        last_tokens = self._last
        suffixes = self._vocabulary.endings
        pair_cache = self._verdicts
        for end in range(len(last_tokens), len(data) + 1):
            start = end
            while True:
                start -= 1
                token = suffixes[data[start:end]]
                if token != _NO_TOKEN:
                    is_valid = pair_cache.get(last_tokens[start] << 32 | token)
                    if is_valid or (
                        is_valid is None and self._judge(last_tokens[start], token)
                    ):
                        break
            last_tokens.append(token)

    def move_to(self, data: bytes) -> None:
        """Replace the contents with `data`, reusing the entries for the common prefix and any long common suffix."""
        start = common_prefix_length(data, self.data)
        if len(data) - start > 2 * self._longest:
            suffix_length = common_prefix_length(
                data[start:][::-1], self.data[start:][::-1]
            )
            self.replace(
                start,
                len(self.data) - suffix_length,
                data[start : len(data) - suffix_length],
            )
        else:
            self._truncate(start)
            self.append(data[start:])

    def replace(self, start: int, stop: int, replacement: bytes) -> int:
        """Replace data[start:stop] and return the number of entries recomputed.

        An entry depends only on the preceding entries within one maximum token length. Once that many consecutive
        entries after the edit match their old values, the remaining entries can be reused.
        """
        suffix = self.data[stop:]
        old_entries = self._last[stop + 1 :]
        self._truncate(start)
        self.append(replacement)
        offset, converged = 0, False
        while offset < len(suffix) and not converged:
            chunk = suffix[offset : offset + self._longest]
            self.append(chunk)
            converged = (
                self._last[-len(chunk) :] == old_entries[offset : offset + len(chunk)]
            )
            offset += len(chunk)
        self.data += suffix[offset:]
        self._last += old_entries[offset:]
        return len(replacement) + offset

    def _truncate(self, length: int) -> None:
        self.data = self.data[:length]
        del self._last[length + 1 :]

    def _judge(self, prev_token: int, token: int) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_valid = self._verdicts[prev_token << 32 | token] = (
            prev_token == _NO_TOKEN or self._vocabulary.can_follow(prev_token, token)
        )
        return is_valid


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    min_length = min(len(left), len(right))
    return (
        min_length
        - (
            (
                int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
            ).bit_length()
            + 7
        )
        // 8
    )
