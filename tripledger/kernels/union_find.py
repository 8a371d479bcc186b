"""Union-find over the edges of one bounded partition, reducing each connected component to a star graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given edges from ``a`` to ``b``, yield each ``node`` with its component's representative node as ``label``."""
    edge_batches = [batch for batch in batches if batch.num_rows]
    if not edge_batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("a", "b") for batch in edge_batches]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "label": endpoints.dictionary.take(root)}
    )
