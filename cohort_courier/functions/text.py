"""SQL string expressions. Case conversion is ASCII-only, so results are locale-independent."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Padding is any character up to and including the space (U+0020); "!" is the first non-padding character.
_PADDING = f"CAST(X'{bytes(range(ord('!'))).hex()}' AS string)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a name or label as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_padding(expr: str) -> str:
    """Strip leading and trailing characters up to and including U+0020."""
    return f"btrim({expr}, {_PADDING})"


def is_blank(expr: str) -> str:
    """Check whether a string is empty or all padding. The comparison short-circuits most rows, avoiding a copy."""
    return f"({expr} < '!' AND {strip_padding(expr)} = '')"


def is_padded(expr: str) -> str:
    """Check whether a string is non-blank and has leading or trailing padding."""
    return f"(({expr} < '!' OR right({expr}, 1) < '!') AND NOT {is_blank(expr)})"


def trimmed_or_null(expr: str) -> str:
    """Trim leading and trailing spaces, converting an empty result to null."""
    return f"nullif(trim({expr}), '')"


def ascii_upper(expr: str) -> str:
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def contains_ignore_case(expr: str, substring: str) -> str:
    """Check whether a string contains `substring` literally, ignoring ASCII case.

    A run of non-letters in `substring` must match exactly. This cheap prefilter rejects nearly all rows
    before a regex is compiled for them.
    """
    non_letters = f"regexp_extract({substring}, '[^A-Za-z]+', 0)"
    pattern = rf"concat(r'(?i)\Q', replace({substring}, r'\E', r'\E\\E\Q'), r'\E')"
    return f"(contains({expr}, {non_letters}) AND regexp_like({expr}, {pattern}))"
