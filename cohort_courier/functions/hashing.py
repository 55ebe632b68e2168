"""SQL hash expressions: row hashes for table comparison and keyed id hashes for deterministic randomization."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from cohort_courier.functions.text import quoted

_PART_BITS = 22
KEYED_HASH_RANGE = 2**62

# Matches a key in a query plan. Set it as spark.sql.redaction.string.regex to redact keys from logged plans.
KEY_PATTERN = r"key-[0-9a-f]{32}"


def row_hash(exprs: Iterable[str]) -> str:
    """Compute a 64-bit hash of the expressions. Spark's hash skips nulls, so null flags are hashed as well."""
    return "xxhash64(" + ", ".join(f"{expr}, {expr} IS NULL" for expr in exprs) + ")"


def row_digest(columns: Iterable[tuple[str, str]]) -> str:
    """Compute a SHA-256 digest for row comparison over columns given as (name, type) pairs.

    Digests match if and only if Spark would group the rows together: null equals null, and -0.0 equals 0.0.
    """
    templates = {
        "double": "{} + 0",
        "float": "{} + 0",
        "timestamp": "unix_micros({})",
        "timestamp_ntz": "string({})",
    }
    fields = [
        f"{templates.get(dtype, '{}').format(quoted(name))} AS c{i}"
        for i, (name, dtype) in enumerate(columns)
    ]
    return f"unhex(sha2(to_json(struct({', '.join(fields)})), 256))"


def split_hash_for_sum(hash_expr: str) -> list[str]:
    """Split a hash into parts small enough to sum trillions of rows in a bigint, which is far cheaper than a decimal.

    The sums form an order-independent checksum in which, unlike with XOR, duplicate rows do not cancel out.
    """
    return [
        f"(shiftrightunsigned({hash_expr}, {shift}) & {2**_PART_BITS - 1})"
        for shift in range(0, 64, _PART_BITS)
    ]


def keyed_hash(key: str, expr: str) -> str:
    """Hash a value to a pseudorandom number below KEYED_HASH_RANGE that depends only on the key and the value."""
    prefix = f"key-{hashlib.sha256(key.encode()).hexdigest()[:32]}:"
    return f"shiftrightunsigned(xxhash64(sha2(concat('{prefix}', CAST({expr} AS string)), 256)), 2)"
