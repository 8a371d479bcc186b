"""Test that stored bookings are passed to the detail stream's stateful operators in packed blocks, not row by row."""

import numpy as np
import pyarrow as pa
import pytest

from tripledger.kernels import held_trips


@pytest.mark.parametrize(("pack_rows", "n_blocks"), [(1000, 3), (200, 9)])
def test_pack_groups_preserves_values_and_grouping(monkeypatch, pack_rows, n_blocks):
    monkeypatch.setattr(held_trips, "_PACK_ROWS", pack_rows)
    rows = [(n % 3, n % 2, 2**60 + n) for n in range(500)]
    table = pa.table(
        list(map(list, zip(*rows, strict=True))), ["group", "version", "booking_id"]
    )
    blocks = pa.Table.from_batches(
        held_trips.pack_groups(table.to_batches(100))
    ).to_pylist()
    unpacked = [
        (block["group"], *row)
        for block in blocks
        for row in np.frombuffer(block["block"], np.int64).reshape(-1, 2).tolist()
    ]
    assert sorted(unpacked) == sorted(rows)
    assert len(blocks) == n_blocks
    assert list(held_trips.pack_groups([])) == []
