"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is target / source size. The cumulative sum of these counts within a source,
shifted by one random offset, assigns each document an interval, and the document is sampled once per integer in that
interval. Its copy count is therefore the expected count rounded up or down. Documents are sorted by size, which keeps
each source's sampled word count within the length of its longest document of the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from cohort_courier.llm.kernels import sanitised_text
from cohort_courier.llm.prefix_sums import with_exclusive_prefix_sum
from cohort_courier.llm.selection import replicate_documents, row_key
from cohort_courier.operators.lookup import Lookup
from cohort_courier.sources.workspace import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts use exact decimals so that their sums don't depend on partitioning.
_DIGITS = 12
_DECIMAL_TYPE = f"decimal(18, {_DIGITS})"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by name in code point order, nulls last."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_no") % len(weights)).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `source`, `size`, `source_size`, source `target` and number of `copies`.

    Sizes and targets are word counts. A budget of `share` times the total word count is split across sources by
    `weight`, an expression over `source` and `source_no`. Targets are capped at `max_copies` times the source size.
    The excess is redistributed by weight, and dropped only if all sources are capped. Null or negative weights are 0.

    A null text has size 0, and texts are never truncated. Null is treated as a regular source. Duplicate rows and rows
    with a null id each count and get a result. Ties in size are broken by a seeded hash, so the same rows and seed
    give the same mix. Other columns are ignored, and empty input gives an empty result.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    word_count = (
        regexp_count(sanitised_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes_df = materialise(
        docs.select("doc_id", row_key("source", "text"), "source", word_count), "sizes"
    )
    # JSON-encode the source so that null sources also have a non-null join key.
    sizes_df = sizes_df.withColumn("source_key", to_json(array("source")))

    source_hash = pmod(xxhash64(lit(seed), "source_key"), lit(10**_DIGITS))
    sources_df = _compute_source_targets(
        sizes_df, weight, share, max_copies
    ).withColumns(
        {
            "expected": coalesce(try_divide("target", "source_size"), lit(0)).cast(
                _DECIMAL_TYPE
            ),
            "offset": (source_hash / 10**_DIGITS).cast(_DECIMAL_TYPE),
        }
    )
    rates_df = (
        Lookup.stored(sources_df, "source_key")
        .attach(sizes_df)
        .withColumn("tie", xxhash64(lit(seed), "row_key"))
    )
    cumulative_df = with_exclusive_prefix_sum(
        rates_df, "before", col("expected"), "source_no", ["size", "tie", "row_key"]
    )
    copies = expr(
        "bigint(floor(offset + before + expected) - floor(offset + before)) AS copies"
    )
    return cumulative_df.select(
        "doc_id", "row_key", "source", "size", "source_size", "target", copies
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix`, emitting each document once per planned copy with all its columns, including the id."""
    return replicate_documents(
        docs,
        plan_mix(docs, weight, share, max_copies, seed),
        F.sum("copies"),
        ["source", "text"],
    )


def _compute_source_targets(
    sizes_df: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's index, size and target. There may be as many sources as documents."""
    totals_df = sizes_df.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), lit(0).alias("corpus")
    )
    indexed_df = with_exclusive_prefix_sum(
        totals_df, "source_no", lit(1), "corpus", [col("source").asc_nulls_last()]
    )
    capacity = col("source_size").cast("double") * max_copies
    sources_df = materialise(
        indexed_df.withColumns(
            {"weight": greatest(weight, lit(0.0)), "room": capacity}
        ),
        "sources",
    )
    target = least("room", col("weight") * _solve_words_per_weight(sources_df, share))
    return sources_df.select(
        "source_key", "source_no", "source_size", target.alias("target")
    )


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Find the words per unit of weight for uncapped sources, raising the rate until no more sources hit their cap."""
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("room") <= col("weight") * rate
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, col("room")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        num_capped, next_rate = sources_df.agg(
            count_if(is_capped), try_divide(remaining_words, uncapped_weight)
        ).first()
        if num_capped <= prev_num_capped or next_rate is None:
            return rate
        rate, prev_num_capped = next_rate, num_capped
