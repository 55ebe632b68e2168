"""Partition-local graph contraction, which reduces the work left for Spark's distributed iterations.

Each routine processes one bounded chunk of rows at a time. The result is correct for any chunking;
better locality only reduces the work in the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 1_000_000


def follow_links(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve each (id, link) to `last`, the final id within the chunk, with the hop count and outgoing link.

    `last` is null if the path enters a cycle within the chunk.
    """
    for chunk in _iter_chunks(batches, chunk_rows):
        chunk = chunk.sort_by("id")
        ids, links = chunk["id"].to_numpy(), chunk["link"]
        target_ids = links.fill_null(0).to_numpy()
        target_idx = np.searchsorted(ids, target_ids).clip(max=len(ids) - 1)
        has_next = links.is_valid().to_numpy() & (ids[target_idx] == target_ids)
        pointers = np.where(has_next, target_idx, np.arange(len(ids)))
        steps = has_next.astype(np.int64)
        for _ in range(len(ids).bit_length()):
            steps = steps + steps[pointers]
            pointers = pointers[pointers]
        has_cycle = has_next[pointers]
        last_idx = pa.array(pointers, mask=has_cycle)
        paths = {
            "id": ids,
            "last": chunk["id"].take(last_idx),
            "steps": steps,
            "link": links.take(last_idx),
        }
        yield from pa.table(paths).to_batches()


def label_components(
    chunk_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each `node` in a chunk of (high, low) edges with `root`, the smallest node in its connected component."""
    for chunk in _iter_chunks(batches, chunk_rows):
        endpoints = np.concatenate([chunk["high"].to_numpy(), chunk["low"].to_numpy()])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_idx, 2)
        parent = np.arange(len(nodes))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
            src, dst = parent[src], parent[dst]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= chunk_rows:
            yield buffer.slice(0, chunk_rows)
            buffer = buffer.slice(chunk_rows)
    if buffer:
        yield buffer
