"""Block-level CRC-32C checksums that Spark can combine into the checksum of a whole file.

Spark's built-in `crc32` uses a different polynomial. A CRC is linear, so the CRC of a file is the
XOR of its blocks' CRCs, each advanced by the number of bytes that follow the block.
"""

from __future__ import annotations

import numpy as np

# Castagnoli polynomial, least significant bit first.
_POLYNOMIAL = 0x82F63B78
_ALL_ONES = 0xFFFFFFFF

_tables: dict[int, np.ndarray] = {}


def crc32c(data: bytes) -> int:
    """Compute a block's CRC-32C by repeatedly folding its first half into its second until one word remains."""
    power = max(2, (len(data) - 1).bit_length())
    words = np.frombuffer(data.rjust(1 << power, b"\0"), dtype="<u4")
    while len(words) > 1:
        power -= 1
        first_half, second_half = np.split(words, 2)
        words = _advance(first_half, power) ^ second_half
    return advance(int(words[0]), 4) ^ advance(_ALL_ONES, len(data)) ^ _ALL_ONES


def advance(crc: int, byte_count: int) -> int:
    """Return a block's contribution to the file's CRC, given that `byte_count` bytes follow the block."""
    state = np.array([crc], dtype="<u4")
    for power in range(byte_count.bit_length()):
        if byte_count >> power & 1:
            state = _advance(state, power)
    return int(state[0])


def _advance(states: np.ndarray, power: int) -> np.ndarray:
    low_table, high_table = _table(power)
    half_words = states.view("<u2")
    return low_table.take(half_words[..., 0::2]) ^ high_table.take(
        half_words[..., 1::2]
    )


def _table(power: int) -> np.ndarray:
    """Return cached lookup tables that advance a state's low and high 16 bits by 2**power zero bytes."""
    if power not in _tables:
        if power:
            states = _advance(_table(power - 1), power - 1)
        else:
            half_words = np.arange(1 << 16, dtype="<u4")
            states = np.stack([half_words, half_words << 16])
            for _ in range(8):
                states = (states >> 1) ^ (states & 1) * np.uint32(_POLYNOMIAL)
        _tables[power] = states
    return _tables[power]
