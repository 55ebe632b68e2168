"""Split the pairwise comparisons within arbitrarily large cells into tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cohort_courier.functions.graphs import label_components
from cohort_courier.operators.lookup import Lookup

TILE_COLUMNS = ("low_block", "high_block")


def with_tiles(
    points: DataFrame, cell_cols: Sequence[str], key_col: str, block_rows: int
) -> DataFrame:
    """Assign each point a `block` and replicate it to every tile (`TILE_COLUMNS`) of its cell that includes the block.

    Most cells have one block and one tile. An oversized cell is hash-partitioned into blocks of about `block_rows`
    rows on `key_col`, which must be unique within the cell. It gets one tile per block and one per pair of blocks.
    """
    block_counts_df = points.groupBy(*cell_cols).agg(
        ceil(count("*") / block_rows).cast("int").alias("blocks")
    )
    joined_df = (
        Lookup.stored(block_counts_df.filter("blocks > 1"), *cell_cols)
        .attach(points)
        .fillna({"blocks": 1})
    )
    replicated_df = joined_df.select(
        *points.columns,
        pmod(xxhash64(key_col), "blocks").cast("int").alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("partner"),
    )
    block_pair = least("block", "partner"), greatest("block", "partner")
    return replicated_df.withColumns(dict(zip(TILE_COLUMNS, block_pair))).drop(
        "partner"
    )


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one (node, root) edge per node, preserving the connected components."""
    if not len(src):
        return src, dst
    (labels,) = label_components(
        len(src), iter([pa.record_batch({"high": src, "low": dst})])
    )
    nodes = labels["node"].to_numpy()
    roots = labels["root"].to_numpy()
    return nodes[nodes != roots], roots[nodes != roots]
