"""Near-duplicate detection for embeddings. Binary codes prune most pairs; the rest get an exact cosine check.

Spark collapses exact duplicates, quantises the distinct vectors and partitions each label into tiles of bounded size.
Large labels are first bucketed with several random-hyperplane LSH tables, so the cost grows far more slowly than
quadratically. Tasks return neighbour counts and a spanning forest, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from cohort_courier.llm.binary_codes import Quantiser, normalise_rows
from cohort_courier.llm.kernels import (
    make_arrow_udf,
    cut,
    eager_shuffle_cleanup,
    to_bytes_and_offsets,
    map_groups,
    with_struct_fields,
)
from cohort_courier.llm.tiles import TILE_COLUMNS, spanning_forest_edges, with_tiles
from cohort_courier.operators.components import find_connected_components
from cohort_courier.operators.lookup import Lookup
from cohort_courier.session import get_shuffle_partitions
from cohort_courier.sources.workspace import materialise

_CELL_COLUMNS = ("label", "dimensions", "table_no", "bucket")
_STRIP_ROWS = 256
_MAX_GATHER_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and partitioning settings for the near-duplicate search.

    Pairs below `threshold` are never linked. A pair at or above it is missed with at most `miss_probability`,
    regardless of input size. This error budget is split evenly between the quantisation bound and LSH.

    Each LSH table shuffles the vectors once. Tables are searched `tables_per_pass` at a time and each pass cleans up
    its shuffle files, so executor disk usage doesn't grow with the number of tables.
    """

    threshold: float = 0.93
    miss_probability: float = 1e-6
    block_rows: int = 2048
    tables_per_pass: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.block_rows, self.tables_per_pass) < 1:
            raise ValueError("block_rows and tables_per_pass must be at least 1")

    def hyperplanes(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table, or (1, 0) if tiling alone is cheaper."""
        num_blocks = math.ceil(num_vectors / self.block_rows)
        if num_blocks <= 1:
            return 1, 0
        num_planes = math.ceil(math.log2(num_blocks))
        collision_probability = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        num_tables = math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_probability)
        )
        return (num_tables, num_planes) if num_tables < num_blocks else (1, 0)


def cluster_embeddings(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Vectors are linked if they have the same label and dimensionality and their double-precision cosine similarity
    meets the threshold. `n_links` counts a row's direct neighbours, `component_id` is the smallest id in its connected
    component, and `kept` marks the row with that id. A row has no links, and is kept, if its id, label or vector is
    null, or if the vector is empty, all zeros or contains a null or non-finite value.

    Duplicate rows are linked to each other and each gets a result. Different vectors with the same id count as one
    node. Other columns are ignored, and empty input gives an empty result.
    """
    hashed_df = vectors.select(
        "vec_id", "label", "embedding", _embedding_digest().alias("digest")
    )
    grouped = hashed_df.filter("digest IS NOT NULL").groupBy(
        "digest", "label", "embedding"
    )
    nodes_df = materialise(
        grouped.agg(
            F.min("vec_id").cast("long").alias("node"), count("*").alias("copies")
        ),
        "nodes",
    )
    links_df = reduce(
        DataFrame.union,
        _search_in_passes(_build_quantised_index(nodes_df, search), search),
    )

    neighbours_df = links_df.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    components_df = find_connected_components(
        links_df.filter("node != root").selectExpr("node AS one", "root AS other")
    )
    clusters_df = nodes_df.join(neighbours_df, "node", "left").join(
        components_df, "node", "left"
    )
    clusters_df = clusters_df.selectExpr(
        "digest",
        "copies - 1 + coalesce(neighbours, 0) AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    return (
        Lookup.stored(clusters_df, "digest")
        .attach(hashed_df.select("vec_id", "digest"))
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _embedding_digest() -> Column:
    """Return a SHA-256 digest of the label and embedding, or null for rows that cannot be linked."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = expr(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return when(is_valid, unhex(sha2(to_json(struct("label", "embedding")), 256)))


def _build_quantised_index(nodes_df: DataFrame, search: CosineSearch) -> DataFrame:
    """Materialise each vector with its binary code, correction factor and bucket in each LSH table."""
    df = nodes_df.withColumn("dimensions", size("embedding"))
    group_sizes = Lookup.stored(
        df.groupBy("label", "dimensions").agg(count("*").alias("peers")),
        "label",
        "dimensions",
    )
    encode_udf = make_arrow_udf(
        _TileSearcher(search).encode, "code binary, factor float, buckets array<long>"
    )
    return materialise(
        with_struct_fields(
            group_sizes.attach(df), encode_udf("embedding", "dimensions", "peers")
        ),
        "codes",
    )


def _search_in_passes(index_df: DataFrame, search: CosineSearch) -> Iterator[DataFrame]:
    """Yield the materialised links of each pass. A label is skipped once all its LSH tables have been searched."""
    num_tables = index_df.agg(F.max(size("buckets"))).first()[0] or 1
    for start in range(0, num_tables, search.tables_per_pass):
        buckets = posexplode(
            F.slice("buckets", start + 1, search.tables_per_pass)
        ).alias("table_no", "bucket")
        bucketed_df = (
            index_df.select("*", buckets)
            .withColumn("table_no", col("table_no") + start)
            .drop("buckets")
        )
        with eager_shuffle_cleanup(index_df.sparkSession):
            links_df = materialise(_search_tiles(bucketed_df, search), "links")
        yield links_df


def _search_tiles(bucketed_df: DataFrame, search: CosineSearch) -> DataFrame:
    tiled_df = with_tiles(bucketed_df, _CELL_COLUMNS, "digest", search.block_rows).drop(
        "digest"
    )
    tiles = tiled_df.repartition(
        get_shuffle_partitions(bucketed_df.sparkSession), *_CELL_COLUMNS, *TILE_COLUMNS
    ).groupBy(*_CELL_COLUMNS, *TILE_COLUMNS)
    return map_groups(
        tiles, _TileSearcher(search).link, "node long, root long, neighbours long"
    )


class _TileSearcher:
    """Executor-side kernels that encode vectors and find similar pairs within a tile."""

    def __init__(self, search: CosineSearch) -> None:
        self._search = search
        self._quantisers: dict[int, Quantiser] = {}

    def encode(
        self, embeddings: pa.Array, dimensions: pa.Array, group_sizes: pa.Array
    ) -> pa.Array:
        shapes = np.column_stack([dimensions.to_numpy(), group_sizes.to_numpy()])
        chunks, row_indices = [], []
        for shape in np.unique(shapes, axis=0):
            row_indices.append(np.flatnonzero((shapes == shape).all(axis=1)))
            unit_vectors = _normalise_embeddings(embeddings.take(row_indices[-1]))
            codes, factors = self._quantiser(unit_vectors).encode(unit_vectors)
            buckets = self._buckets(unit_vectors, *self._search.hyperplanes(shape[1]))
            row_offsets = np.arange(len(unit_vectors) + 1)
            fields = {
                "code": cut(codes.ravel(), row_offsets * codes.shape[1]).cast(
                    pa.binary()
                ),
                "factor": factors,
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * buckets.shape[1], buckets.ravel()
                ),
            }
            chunks.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(chunks).take(np.concatenate(row_indices).argsort())

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector's spanning-forest root and neighbour count in the tile, including duplicates."""
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        neighbour_counts = np.zeros(len(tile), np.int64)
        members = roots = np.empty(0, np.int64)
        for left, right in self._links(tile):
            np.add.at(neighbour_counts, left, copies[right])
            np.add.at(neighbour_counts, right, copies[left])
            members, roots = spanning_forest_edges(
                np.append(members, left), np.append(roots, right)
            )
        root_ids = nodes.copy()
        root_ids[members] = nodes[roots]
        return pa.table(
            {"node": nodes, "root": root_ids, "neighbours": neighbour_counts}
        ).filter(neighbour_counts > 0)

    def _links(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tile's matching pairs, skipping those already counted in an earlier LSH table."""
        unit_vectors = _normalise_embeddings(tile["embedding"].combine_chunks())
        _, num_planes = self._search.hyperplanes(tile["peers"][0].as_py())
        previous_buckets = self._buckets(
            unit_vectors, tile["table_no"][0].as_py(), num_planes
        )
        for pairs in self._candidates(tile, unit_vectors):
            for left, right in np.array_split(
                pairs,
                1 + pairs.size * unit_vectors.shape[1] // _MAX_GATHER_ELEMENTS,
                axis=1,
            ):
                is_new = (previous_buckets[left] != previous_buckets[right]).all(axis=1)
                left, right = left[is_new], right[is_new]
                is_match = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= self._search.threshold
                )
                yield left[is_match], right[is_match]

    def _candidates(
        self, tile: pa.Table, unit_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate row pairs whose estimated cosine similarity is too high to prune."""
        quantiser = self._quantiser(unit_vectors)
        search = self._search
        codes = to_bytes_and_offsets(tile["code"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        factors = tile["factor"].to_numpy()
        blocks = tile["block"].to_numpy()
        bounds = quantiser.lowest_estimate(
            factors, search.threshold, search.miss_probability / 2
        )
        left_block, right_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        rotated = quantiser.rotate(unit_vectors[right])
        for chunk in np.array_split(left, 1 + len(left) // _STRIP_ROWS):
            rows, columns = np.nonzero(
                quantiser.estimate(codes[chunk], factors[chunk], rotated)
                >= bounds[chunk, None]
            )
            pairs = np.stack([chunk[rows], right[columns]])
            yield pairs if left_block != right_block else pairs[:, pairs[0] < pairs[1]]

    def _buckets(
        self, unit_vectors: np.ndarray, num_tables: int, num_planes: int
    ) -> np.ndarray:
        """Return each vector's bucket in the first `num_tables` LSH tables, using one sign bit per hyperplane."""
        buckets = np.zeros((len(unit_vectors), num_tables), np.int64)
        for table_no in range(num_tables):
            rng = np.random.default_rng(
                [self._search.seed, unit_vectors.shape[1], 1 + table_no]
            )
            sign_bits = (
                unit_vectors @ rng.normal(size=(unit_vectors.shape[1], num_planes)) > 0
            )
            buckets[:, table_no] = sign_bits @ (1 << np.arange(num_planes))
        return buckets

    def _quantiser(self, unit_vectors: np.ndarray) -> Quantiser:
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._quantisers:
            self._quantisers[dimensions] = Quantiser(dimensions, self._search.seed)
        return self._quantisers[dimensions]


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    return normalise_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))
