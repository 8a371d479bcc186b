"""Sum-of-squares bin packing of one lane's documents into context windows."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm.kernels.text import sizes_to_offsets, to_blobs

# Storage dtype for the token IDs in pieces and sequences.
ID_TYPE = np.dtype("<u4")


class Piece(NamedTuple):
    """A contiguous span of token IDs from the document at ``row``."""

    row: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer that greedily minimizes the sum of squared open-window counts per fill level.

    As a result, few windows have the same remaining capacity, and most piece sizes fill some window exactly
    (Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006).
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_at_level = np.zeros(capacity + 1, np.int32)
        self.at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where ``size`` tokens increase the sum least (highest on ties). 0 means a new window."""
        source_counts = self.n_at_level[: self.capacity - size + 1]
        cost_delta = 2 * self.n_at_level[size:] + 1
        cost_delta[-1] = 0
        cost_delta[1:] = np.where(
            source_counts[1:] > 0,
            cost_delta[1:] - 2 * source_counts[1:] + 1,
            np.iinfo(np.int32).max,
        )
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> None:
        """Add a piece to a window at the best fill level."""
        level, window = self.best_level(piece.length), []
        if level:
            window = self.at_level[level].pop()
            self.n_at_level[level] -= 1
        window.append(piece)
        self.at_level[level + piece.length].append(window)
        self.n_at_level[level + piece.length] += 1

    def windows(self) -> list[list[Piece]]:
        """Return all windows in descending order of fill level."""
        return [
            window
            for level in sorted(self.at_level, reverse=True)
            for window in self.at_level[level]
        ]


def pack(sizes: list[int], capacity: int, min_gap: int | None) -> list[list[Piece]]:
    """Pack documents of the given sizes into windows in arrival order, first splitting any that exceed ``capacity``."""
    packer = SumOfSquaresPacker(capacity)
    for row, size in enumerate(sizes):
        for start in range(0, size, capacity):
            packer.place(Piece(row, start, min(capacity, size - start)))
    return (
        packer.windows()
        if min_gap is None
        else fill_gaps(packer.windows(), capacity, min_gap)
    )


def fill_gaps(
    windows: list[list[Piece]], capacity: int, min_gap: int
) -> list[list[Piece]]:
    """After packing, fill gaps of at least ``min_gap`` tokens with pieces from the last, least full windows."""
    target_index = 0
    while target_index < len(windows) - 1:
        gap = capacity - sum(piece.length for piece in windows[target_index])
        while gap >= min_gap and target_index < len(windows) - 1:
            row, start, length = windows[-1].pop()
            windows[target_index].append(Piece(row, start, min(length, gap)))
            if length > gap:
                windows[-1].append(Piece(row, start + gap, length - gap))
            elif not windows[-1]:
                windows.pop()
            gap -= min(length, gap)
        target_index += 1
    return windows


def pack_lane(
    docs: pa.Table, id_type: str, n_lanes: int, capacity: int, min_gap: int | None
) -> pa.Table:
    """Pack a lane's documents in ``arrival`` order and return one row per piece. Input ``ids`` have dtype ``id_type``."""
    order = pc.sort_indices(docs["arrival"]).to_numpy()
    lane = docs["lane"][0].as_py()
    ids = [np.frombuffer(blob.as_buffer(), id_type) for blob in docs["ids"]]
    placements = []
    for window_index, window in enumerate(
        pack([len(ids[row]) for row in order], capacity, min_gap)
    ):
        offset = 0
        for arrival_index, start, length in window:
            placements.append(
                (
                    order[arrival_index],
                    start,
                    length,
                    len(ids[order[arrival_index]]),
                    window_index * n_lanes + lane,
                    offset,
                )
            )
            offset += length
    rows, *column_values = np.array(placements, np.int64).T
    columns = dict(
        zip(
            ("start", "length", "doc_tokens", "sequence_id", "offset"),
            column_values,
            strict=True,
        )
    )
    packed_ids = np.concatenate(
        [ids[row][start : start + length] for row, start, length, *_ in placements],
        dtype=ID_TYPE,
    )
    blobs = to_blobs(packed_ids, sizes_to_offsets(columns["length"]))
    return pa.table({"doc_id": docs["doc_id"].take(rows), **columns, "ids": blobs})
