"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from cohort_courier.functions.graphs import CHUNK_ROWS, label_components
from cohort_courier.operators.lookup import Lookup
from cohort_courier.session import map_batches
from cohort_courier.sources.workspace import (
    WriteCounter,
    intermediate_path,
    materialise,
    store,
    temporary_tables,
)

COMPONENT_COLUMNS = ("level", "label")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add COMPONENT_COLUMNS, which identify each node's connected component in the edge list (`one`, `other`)."""
    singletons = df.withColumns({"level": lit(0), "label": col(node_col).cast("long")})
    output_path = intermediate_path(df.sparkSession, "components")
    with temporary_tables(df.sparkSession):
        return store(
            _relabel(singletons, _label_components(edges, chunk_rows, level=1)),
            output_path,
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`one`, `other`) with `component_id`, the smallest node in its component."""
    nodes = edges.select(explode(array("one", "other")).alias("node")).distinct()
    labelled = with_component(nodes, "node", edges)
    component_ids = labelled.groupBy(*COMPONENT_COLUMNS).agg(
        F.min("node").alias("component_id")
    )
    return (
        Lookup(component_ids, *COMPONENT_COLUMNS)
        .attach(labelled)
        .drop(*COMPONENT_COLUMNS)
    )


def _label_components(edges: DataFrame, chunk_rows: int, level: int) -> DataFrame:
    """Return each hashed edge endpoint as `node`, with the `level` and `label` that identify its component.

    Each task finds its local components. Conflicting roots for the same node become the edges of a
    contracted graph, which is labelled recursively. The hash is bijective on longs and reorders the nodes
    at each level, so each level is expected to eliminate a constant fraction of them, even on a long path.
    """
    endpoints = xxhash64("one"), xxhash64("other")
    oriented = edges.filter("one != other").select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    # A total ordering ensures a retried task produces the same chunks as the attempt downstream tasks already read.
    sorted_edges = (
        oriented.distinct()
        .repartitionByRange("high", "low")
        .sortWithinPartitions("high", "low")
    )
    roots = map_batches(
        sorted_edges, partial(label_components, chunk_rows), "node long, root long"
    )
    # A node has at most one root per chunk, so window partitions stay small even for high-degree nodes.
    roots = roots.repartition("node").distinct()
    labelled = roots.withColumn("label", F.min("root").over(Window.partitionBy("node")))
    conflict_counter = WriteCounter(labelled, "root != label")
    merged = materialise(conflict_counter.rows, "roots")
    nodes = merged.filter("root = label").select(
        "node", lit(level).alias("level"), "label"
    )
    if not conflict_counter.total:
        return nodes
    parent_labels = _label_components(
        merged.selectExpr("root AS one", "label AS other"), chunk_rows, level + 1
    )
    return materialise(_relabel(nodes, parent_labels), "labels")


def _relabel(df: DataFrame, parent_labels: DataFrame) -> DataFrame:
    """Replace each row's component with the higher-level component it was merged into, if any."""
    lookup = Lookup(
        parent_labels.selectExpr(
            "node AS hashed", "level AS new_level", "label AS new_label"
        ),
        "hashed",
    )
    return (
        lookup.attach(df.withColumn("hashed", xxhash64("label")))
        .withColumns(
            {
                "level": coalesce("new_level", "level"),
                "label": coalesce("new_label", "label"),
            }
        )
        .select(df.columns)
    )
