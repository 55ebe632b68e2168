"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohort_courier.sources.workspace import create_small_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "one",
        "One  two\tthree",
        "a\0b",
        "12 + 34 = 46",
        "no\xa0break here",
    ),
    *(
        "ÄÖÜ straße İ",
        "é",
        "😀 😀",
        "日本語のテキスト。",
        "it's we'll  \n x ",
        "<|endoftext|>",
        "\x1c\x85 end\\",
    ),
]
# Column names that the operators use internally.
CLASHING_NAMES = """
    score kept rejected_by n_words fingerprint component_id row_key document n_rows copies size target weight source_no
    spans content content_digest n_bytes n_tokens token_ids decoded model language entropies digest node col row shard
    number said part_no n_parts conversation place _origin _range _salt _splits _slot _word _bits
    holder _code _plane_0 code a.b""".split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) and any extra columns."""
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_columns_ddl}"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def make_edge_case_documents(long_text: str) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, `long_text`, boundary ids, a duplicate row and a null id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, long_text),
        (-(2**63), generate_text(1, 60)),
    ]
    return [*rows, rows[-1], (None, generate_text(2, 60))]


def generate_text(
    seed: object,
    n_words: int,
    syllables: str = "ba do ken li mu nor pe ra sil tu vo wen",
) -> str:
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def reference_connected_components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
