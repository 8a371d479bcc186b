"""The two stateful processors of the detail stream: booking-to-trip lookup and per-trip request processing.

Each state store key is a *group* of about a thousand bookings, stored as one packed block of integers, so
Python is called once per affected group rather than once per row. Input rows with ``kind`` 0 upsert a
``block`` of bookings, each tagged with a warehouse version. All other rows are requests. Groups are processed as
NumPy arrays, because at this size the call overhead of a pandas operation far exceeds the actual work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor

from tripledger.kernels.trip_walk import NO_PROVIDER, EventArrays, process_events

# Sentinel for a booking's ``trip_group`` or ``sells``: its trip is not in state, so its requests produce no output.
NOT_IN_STATE = -1
# Outcome emitted when a group exceeds the per-task row limit. The state is incomplete from then on.
OVERRUN = "overrun"
ROUTED_COLUMNS = ["group", "seq", "booking_id", "kind"]
# Requests for unknown bookings are spread over this many dedicated groups, which have negative keys and no state.
_N_UNMATCHED_GROUPS = 64
_OVERRUN_GROUP = -1 - _N_UNMATCHED_GROUPS
_REQUEST_COLUMNS = ("seq", "booking_id", "kind")
# Indices into ``TripRequestProcessor.columns``.
_BOOKING, _TRIP, _PROVIDER, _SELLS = range(4)
# Approximate maximum number of bookings that a task buffers while packing.
_PACK_ROWS = 2**20


def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of a ``group`` key and integer columns into a few rows per group, each with a binary ``block``.

    Spark feeds a stateful processor row by row in Python, which costs more than the processing itself.
    """
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if (n_rows := n_rows + batch.num_rows) >= _PACK_ROWS:
            yield _pack_by_group(np.vstack(buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield _pack_by_group(np.vstack(buffer))


class _BookingStateProcessor(StatefulProcessor):
    """Stores the ``columns`` of each group's bookings. State from a different ``epoch`` is ignored."""

    columns: list[str]

    def __init__(self, epoch: int, max_rows: int):
        self._epoch, self._max_rows = epoch, max_rows

    def init(self, handle) -> None:
        self._state = handle.getValueState("bookings", "epoch long, block binary")

    def close(self) -> None:
        """Do nothing: Spark commits the state, and there are no other resources to release."""

    def _take(
        self, chunks: Iterator[pd.DataFrame]
    ) -> tuple[np.ndarray, np.ndarray, bool] | None:
        """Return the bookings (latest last), the requests and whether any updates arrived, or None if over the row limit."""
        epoch, block = self._state.get() or (None, b"")
        stored = np.frombuffer(
            block if epoch == self._epoch else b"", np.int64
        ).reshape(-1, len(self.columns))
        update_chunks = []
        request_chunks = []
        n_rows = len(stored)
        for chunk in chunks:
            rows = np.column_stack(
                [chunk[name].to_numpy(np.int64) for name in _REQUEST_COLUMNS]
            )
            is_request = rows[:, _REQUEST_COLUMNS.index("kind")] > 0
            blocks = b"".join(filter(None, chunk["block"].to_numpy()[~is_request]))
            versioned_rows = np.frombuffer(blocks, np.int64).reshape(
                -1, 1 + len(self.columns)
            )
            if (
                n_rows := n_rows + len(versioned_rows) + is_request.sum()
            ) <= self._max_rows:
                update_chunks.append(versioned_rows)
                request_chunks.append(rows[is_request])
        if n_rows > self._max_rows:
            return None
        updates = np.vstack(update_chunks)
        version_order = np.argsort(updates[:, 0], kind="stable")
        return (
            np.vstack([stored, updates[version_order, 1:]]),
            np.vstack(request_chunks),
            len(updates) > 0,
        )

    def _hold(self, bookings: np.ndarray) -> None:
        self._state.update((self._epoch, bookings.tobytes()))


class TripLookupProcessor(_BookingStateProcessor):
    """Routes each request to the group of its booking's trip. Input is grouped by booking."""

    columns = ["booking_id", "trip_group"]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if not (inputs := self._take(rows)):
            yield pd.DataFrame([(_OVERRUN_GROUP, 0, 0, 0)], columns=ROUTED_COLUMNS)
            return
        bookings, requests, has_updates = inputs
        if has_updates:
            self._hold(bookings := _keep_last_per_key(bookings, _BOOKING))
        indices = _find_booking_indices(requests, bookings)
        groups = np.append(bookings[:, 1], -1 - key[0] % _N_UNMATCHED_GROUPS)[indices]
        yield pd.DataFrame(
            np.column_stack([groups, requests])[
                (indices < 0) | (groups != NOT_IN_STATE)
            ],
            columns=ROUTED_COLUMNS,
        )


class TripRequestProcessor(_BookingStateProcessor):
    """Processes requests in ``seq`` order and saves provider changes to state. Input is grouped by trip."""

    columns = ["booking_id", "trip_id", "provider_id", "sells"]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] < 0:
            yield from (
                _build_rejections(
                    chunk["seq"], OVERRUN if key[0] == _OVERRUN_GROUP else "no_booking"
                )
                for chunk in rows
            )
            return
        if not (inputs := self._take(rows)):
            yield _build_rejections(pd.Series([0]), OVERRUN)
            return
        bookings, requests, has_updates = inputs
        tombstones = _keep_last_per_key(
            bookings[bookings[:, _SELLS] == NOT_IN_STATE], _TRIP
        )
        tracked = _keep_last_per_key(
            bookings[~np.isin(bookings[:, _TRIP], tombstones[:, _TRIP])], _BOOKING
        )

        requests = requests[np.argsort(requests[:, 0], kind="stable")]
        indices = _find_booking_indices(requests, tracked)
        (seqs, _, kinds), indices = requests[indices >= 0].T, indices[indices >= 0]
        outcomes, (before, after) = np.full(len(seqs), "no_provider", object), np.zeros(
            (2, len(seqs)), np.int64
        )
        has_provider = tracked[indices, _SELLS] != NO_PROVIDER
        if has_provider.any():
            requested = tracked[indices[has_provider]]
            results = _walk(tracked, requested, kinds[has_provider])
            outcomes[has_provider] = np.where(
                results["capable"], "accepted", "not_capable"
            )
            before[has_provider], after[has_provider] = (
                results["provider_before"],
                results["provider_after"],
            )
            requested[:, _PROVIDER], requested[:, _SELLS] = (
                results["provider_after"],
                results["sells"],
            )
            tracked = _keep_last_per_key(np.vstack([tracked, requested]), _BOOKING)
        if has_updates or has_provider.any():
            self._hold(np.vstack([tombstones, tracked]))
        if len(seqs):
            yield pd.DataFrame(
                {
                    "seq": seqs,
                    "outcome": outcomes,
                    "provider_before": before,
                    "provider_after": after,
                }
            )


def _pack_by_group(rows: np.ndarray) -> pa.RecordBatch:
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    groups, offsets = np.unique(rows[:, 0], return_index=True)
    blocks = [group_rows.tobytes() for group_rows in np.split(rows[:, 1:], offsets[1:])]
    return pa.record_batch(
        [pa.array(groups), pa.array(blocks, pa.binary())], ["group", "block"]
    )


def _keep_last_per_key(rows: np.ndarray, key_index: int) -> np.ndarray:
    return rows[::-1][np.unique(rows[::-1, key_index], return_index=True)[1]]


def _find_booking_indices(requests: np.ndarray, bookings: np.ndarray) -> np.ndarray:
    """Return the row index of each request's booking, or -1 if it is not found."""
    return pd.Index(bookings[:, _BOOKING]).get_indexer(
        requests[:, _REQUEST_COLUMNS.index("booking_id")]
    )


def _walk(
    bookings: np.ndarray, requested: np.ndarray, kinds: np.ndarray
) -> dict[str, np.ndarray]:
    """Process requests in order. ``requested`` holds each request's booking row, and ``kinds`` its kind."""
    trip_bookings = bookings[np.isin(bookings[:, _TRIP], requested[:, _TRIP])]
    rows = np.vstack([trip_bookings, requested])
    kinds = np.append(np.zeros(len(trip_bookings), np.int64), kinds)
    trip_order = np.argsort(rows[:, _TRIP], kind="stable")
    booking, trip, provider, sells = rows[trip_order].T
    events = EventArrays(
        np.unique(trip, return_inverse=True)[1], booking, kinds[trip_order], provider
    )
    request_indices = np.argsort(trip_order)[len(trip_bookings) :]
    return {
        name: values[request_indices]
        for name, values in process_events(events, sells, test_capability=True).items()
    }


def _build_rejections(seqs: pd.Series, outcome: str) -> pd.DataFrame:
    return pd.DataFrame(
        {"seq": seqs, "outcome": outcome, "provider_before": 0, "provider_after": 0}
    )
