"""SimHash near-duplicate detection using an exact range join on segment popcounts.

Each fingerprint is split into 32 two-bit segments, whose popcounts form the coordinates of a point. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. A grid join finds candidate pairs within range, which are then verified by fingerprint.

A single grid is inefficient in 32 dimensions: with few axes its cells hold too many points, and with many axes each
cell has too many neighbours to search. The join therefore uses a family of unit grids, each over half of the axes,
chosen so that any two points within range share a cell in at least one grid (the covering scheme of Pagh, 2016).
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from cohort_courier.llm.kernels import map_texts, run_start_mask, iter_complete_groups
from cohort_courier.llm.selection import replicate_documents, row_key
from cohort_courier.llm.tiles import TILE_COLUMNS, spanning_forest_edges, with_tiles
from cohort_courier.operators.components import find_connected_components
from cohort_courier.operators.lookup import Lookup
from cohort_courier.session import map_batches, get_shuffle_partitions
from cohort_courier.sources.workspace import materialise

HASH_SEED = 42

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_MAX_SUPPORTED_DISTANCE = 7
_STRETCH = re.compile(rb"(?s).{1,1000000}\S*")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, 64-bit `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. Words are split on
    ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null
    or blank text has fingerprint 0 and is matched like any other. Texts are never truncated.

    Duplicate rows each get a result. Rows with a null id can connect other rows but never supply the group's id, so
    `component_id` is null only if every id in the group is null. Other columns are ignored. Empty input gives empty
    output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words), "long"
    ).alias("fingerprint")
    doc_fingerprints = materialise(
        docs.select("doc_id", row_key("text"), fingerprint), "fingerprints"
    )
    # Deduplicate by fingerprint so that all copies of a text become a single point.
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
    )
    points = materialise(distinct_fingerprints, "points")
    edges = materialise(
        link_similar_fingerprints(points, max_distance, block_rows), "links"
    )

    roots = find_connected_components(edges).toDF("fingerprint", "root")
    # Most documents are singletons, so only those with duplicates need a lookup entry.
    duplicate_points = points.join(roots, "fingerprint", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    group_members = materialise(
        duplicate_points.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    component_lookup = Lookup(
        group_members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root"
    )
    doc_components = Lookup.stored(
        component_lookup.attach(group_members).select("fingerprint", "component_id"),
        "fingerprint",
    ).attach(doc_fingerprints)
    return doc_components.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each `simhash_groups` group, preserving all columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    decisions = groups.withColumn("copies", expr("int(doc_id <=> component_id)"))
    return replicate_documents(docs, decisions, F.max("copies"), ["text"])


def link_similar_fingerprints(
    points: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges (one, other) between distinct `fingerprint` values.

    The edges produce the same connected components as the full set of pairs within `max_distance`.
    """
    masks = array(
        *map(lit, np.array(grid_masks(max_distance), np.uint64).view(np.int64).tolist())
    )
    grid_points = points.select(
        "fingerprint",
        _segment_popcounts().alias("counts"),
        explode(masks).alias("grid"),
    )
    cell_key = xxhash64("grid", col("counts").bitwiseAND(col("grid")))
    tiled_points = with_tiles(
        grid_points.select("fingerprint", "counts", cell_key.alias("cell")),
        ["cell"],
        "fingerprint",
        block_rows,
    )
    # Cells or tiles with colliding hashes are searched together, which adds a few comparisons but misses no matches.
    points_by_tile = tiled_points.select(
        xxhash64("cell", *TILE_COLUMNS).alias("tile"), "fingerprint", "counts"
    )
    points_by_tile = points_by_tile.repartition(
        get_shuffle_partitions(points.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return map_batches(
        points_by_tile,
        partial(_find_edges_in_tiles, max_distance),
        "one long, other long",
    )


def grid_masks(max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the segment popcounts on that grid's axes.

    For any `max_distance` axes, at least one grid excludes them all. Axes and grids are non-zero vectors of
    max_distance + 1 bits, and a grid includes the axes with which its dot product is odd. Since `max_distance` axes
    cannot span the space, some grid is orthogonal to all of them.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    vectors = range(1, 2 ** (max_distance + 1))
    axes = list(
        islice(cycle(random.Random(0).sample(vectors, len(vectors))), _SEGMENTS)
    )
    return [
        sum(
            0b11 << 2 * segment
            for segment, axis in enumerate(axes)
            if (axis & grid).bit_count() % 2
        )
        for grid in vectors
    ]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        bit_counts = n_shingles = 0
        for hashes in _iter_shingle_hashes(shingle_words, text):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            n_shingles += len(hashes)
        fingerprint_bits[row] = bit_counts > n_shingles // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _iter_shingle_hashes(shingle_words: int, text: bytes) -> Iterator[np.ndarray]:
    """Yield shingle hashes one text chunk at a time, carrying over trailing words so shingles can span chunks."""
    shingle_size, words = (
        min(shingle_words, len(text.split(maxsplit=shingle_words))),
        [],
    )
    for chunk in _STRETCH.finditer(text):
        words = (
            words[max(0, len(words) - shingle_size + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )


def _segment_popcounts() -> Column:
    """Compute the popcount of each fingerprint segment, packed into that segment's own two bits."""
    shifted = "shiftrightunsigned(fingerprint, 1)"
    return expr(
        f"((fingerprint ^ {shifted}) & {_LOW_BITS_MASK}) | shiftleft(fingerprint & {shifted} & {_LOW_BITS_MASK}, 1)"
    )


def _find_edges_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (_links(max_distance, *columns) for columns in iter_complete_groups(batches))


def _links(
    max_distance: int,
    tile_ids: np.ndarray,
    fingerprints: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Find edges by comparing each row with the rows at offsets 1, 2, 3, ... below the size of its tile.

    Sorting the largest tiles first keeps the active rows contiguous, which avoids a gather. Some pairs then cross a
    tile boundary, which is harmless because every candidate pair is verified.
    """
    tile_sizes = np.diff(np.flatnonzero(run_start_mask(tile_ids)), append=len(tile_ids))
    tile_sizes = tile_sizes.repeat(tile_sizes)
    order = (-tile_sizes).argsort(kind="stable")
    fingerprints = fingerprints[order]
    counts = counts[order].view(np.uint64)
    # Encode the counts 0, 1, 2 in unary (00, 01, 11) so that the popcount of an XOR gives the Manhattan distance.
    bits = fingerprints.view(np.uint64)
    unary_counts = counts | (counts >> 1 & _LOW_BITS_MASK)
    active_row_counts = len(tile_sizes) - np.bincount(tile_sizes).cumsum()
    src = dst = np.empty(0, np.int64)
    for offset, end in enumerate(active_row_counts[1:-1].tolist(), start=1):
        candidates = np.flatnonzero(
            np.bitwise_count(unary_counts[: end - offset] ^ unary_counts[offset:end])
            <= max_distance
        )
        if not len(candidates):
            continue
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        src = np.append(src, fingerprints[matches])
        dst = np.append(dst, fingerprints[matches + offset])
        if len(src) > 2 * len(tile_ids):
            src, dst = spanning_forest_edges(src, dst)
    return pa.record_batch(list(spanning_forest_edges(src, dst)), ["one", "other"])
