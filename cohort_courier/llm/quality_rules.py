"""Heuristic quality rules, applied as a cascade that short-circuits at the first rule to reject a text.

Rules are profiled on a sample and ordered by rejections per second, so that cheap, selective rules run before
expensive ones. The order affects the runtime and the reported rejection reason, but never whether a text is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohort_courier.llm.kernels import map_texts, with_struct_fields

SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 2000

_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ASCII_NON_LETTERS = bytes(byte for byte in range(0x80) if not chr(byte).isalpha())
_ASCII_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))


class TextMetrics(dict):
    """Metrics for one text, keyed by the names in METRICS. Each is computed on first access and cached."""

    def __missing__(self, name: str):
        self[name] = METRICS[name](self)
        return self[name]


def _count_bytes_excluding(unwanted: bytes, text: TextMetrics) -> int:
    return len(text["bytes"].translate(None, unwanted))


def _count_words_in_repeated_trigrams(text: TextMetrics) -> int:
    # Encode each word as the index of its first occurrence, then sort so that identical trigrams are adjacent.
    word_ids = np.fromiter(
        map({}.setdefault, text["words"], count()), np.int64, text["n_words"]
    )
    bigrams = word_ids[:-2] << 32 | word_ids[1:-1]
    third_words = word_ids[2:]
    order = np.lexsort([third_words, bigrams])
    bigrams = bigrams[order]
    third_words = third_words[order]
    matches_next = (bigrams[1:] == bigrams[:-1]) & (third_words[1:] == third_words[:-1])
    if not matches_next.any():
        return 0
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[1:][matches_next]] = is_repeated[order[:-1][matches_next]] = True
    return np.count_nonzero(np.convolve(is_repeated, [True, True, True]))


# Words are split on ASCII whitespace and lines on \n. Blank lines are ignored.
METRICS: dict[str, Callable[[TextMetrics], object]] = {
    "words": lambda text: text["bytes"].split(),
    "lines": lambda text: [line for line in text["bytes"].split(b"\n") if line.strip()],
    "n_words": lambda text: len(text["words"]),
    "n_lines": lambda text: len(text["lines"]),
    "word_chars": partial(_count_bytes_excluding, _WHITESPACE + _CONTINUATION_BYTES),
    # Count every non-ASCII character as a letter to avoid penalising non-Latin scripts.
    "n_letters": partial(
        _count_bytes_excluding, _ASCII_NON_LETTERS + _CONTINUATION_BYTES
    ),
    "n_capitals": lambda text: len(text["bytes"])
    - _count_bytes_excluding(_ASCII_UPPERCASE, text),
    "n_symbols": lambda text: len(text["bytes"])
    - _count_bytes_excluding(SYMBOLS, text),
    "n_dup_lines": lambda text: text["n_lines"] - len(set(text["lines"])),
    "n_repeat_words": _count_words_in_repeated_trigrams,
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    Rule("too_short", lambda text: text["n_words"] < 50),
    Rule("repeated_phrases", lambda text: 2 * text["n_repeat_words"] > text["n_words"]),
    Rule("repeated_lines", lambda text: text["n_dup_lines"] > 0.5 * text["n_lines"]),
    Rule("symbols", lambda text: text["n_symbols"] > 0.25 * text["n_words"]),
    Rule(
        "odd_word_length",
        lambda text: not 2 * text["n_words"]
        <= text["word_chars"]
        <= 15 * text["n_words"],
    ),
    Rule("few_letters", lambda text: text["n_letters"] < 0.5 * text["word_chars"]),
    Rule("shouting", lambda text: text["n_capitals"] > 0.6 * text["n_letters"]),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Return the rules in evaluation order, based on profiling a random sample of about `sample_rows` texts.

    Greedily picks the rule that rejects the most remaining texts per second of its runtime, so a rule that is
    redundant with an earlier one moves to the end. Ties go to the cheaper rule. If the sample is empty, the input
    order is preserved.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profile_col = map_texts(
        partial(_profile_rules, rules), "seconds array<double>, rejected array<boolean>"
    )
    profiles = sample.select(profile_col.alias("trial")).select("trial.*").toArrow()
    seconds, rejected = (
        np.array(column.to_pylist()).reshape(len(profiles), len(rules))
        for column in profiles.columns
    )
    costs, rejected = seconds.sum(axis=0) + np.finfo(float).eps, rejected.astype(bool)

    remaining_indices = list(range(len(rules)))
    ordered_rules = []
    while remaining_indices:
        best_idx = max(
            remaining_indices,
            key=lambda idx: (rejected[:, idx].sum() / costs[idx], -costs[idx]),
        )
        remaining_indices.remove(best_idx)
        ordered_rules.append(rules[best_idx])
        rejected = rejected[~rejected[:, best_idx]]
    return ordered_rules


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and a column for each count in METRICS that is listed in `report`.

    `rejected_by` is the first rule in the cascade to reject the text, or null. If a text fails several rules, the
    value depends on the profiled order and can vary between runs. Reported counts are also computed for rejected texts.

    Null text is treated as empty, and therefore too short. Texts are never truncated. Rows are evaluated
    independently, so duplicate rows and null ids have no effect. Existing columns with the same names are replaced.
    Empty input gives empty output.
    """
    cascade = partial(_run_cascade, order_rules(docs, rules, sample_rows), report)
    result_schema = ", ".join(
        [*(f"{name} long" for name in report), "rejected_by string", "kept boolean"]
    )
    return with_struct_fields(docs, map_texts(cascade, result_schema))


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that `apply_quality_rules` would mark as kept, with their columns unchanged."""
    cascade = partial(_run_cascade, order_rules(docs, rules, sample_rows), ())
    return docs.filter(map_texts(cascade, "rejected_by string, kept boolean")["kept"])


def _profile_rules(rules: Sequence[Rule], texts: pa.Array) -> pa.Array:
    """Record each rule's runtime and result for each text. Cached metrics are not shared between rules."""
    profiles = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        timestamps, rejected = [time.perf_counter()], []
        for rule in rules:
            rejected.append(bool(rule.rejects(TextMetrics(bytes=text))))
            timestamps.append(time.perf_counter())
        profiles.append((np.diff(timestamps), rejected))
    return pa.array(
        profiles,
        pa.struct(
            {"seconds": pa.list_(pa.float64()), "rejected": pa.list_(pa.bool_())}
        ),
    )


def _run_cascade(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    results = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        metrics = TextMetrics(bytes=text)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        results.append(
            (*(metrics[name] for name in report), rejected_by, rejected_by is None)
        )
    fields = dict.fromkeys(report, pa.int64()) | {
        "rejected_by": pa.string(),
        "kept": pa.bool_(),
    }
    return pa.array(results, pa.struct(fields))
