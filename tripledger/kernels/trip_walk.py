"""The sequential step of provider consolidation: processing each trip's events in order.

Nearly all trips are short and are vectorized with NumPy: the first request of every trip at once,
then the second, and so on. This compares each request with every booking in its trip, so the few long
trips are instead processed one event at a time, using heaps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Mask for a provider with null services: it passes the capability check but is never selected.
UNKNOWN_SERVICES = 1 << 30
# Mask for a booking with no provider, regardless of its ``provider_id``. It is never selected and makes no requests.
NO_PROVIDER = 1 << 29
# Event kind that assigns the event's provider to its booking, skipping the capability check and provider selection.
REASSIGN = 1 << 8
MAX_LOCKSTEP_EVENTS = 64
_ANY_KIND = -1


class EventArrays(NamedTuple):
    """Parallel arrays sorted by trip and turn. Kind 0 adds a booking and precedes the requests for it."""

    trip: np.ndarray
    booking: np.ndarray
    kind: np.ndarray
    provider: np.ndarray


class ProviderMasks(NamedTuple):
    """Bitmasks by provider index: the kinds each provider ``sells`` and the kinds it ``accepts`` requests for."""

    sells: np.ndarray
    accepts: np.ndarray


def walk_trips(
    batches: Iterator[pa.RecordBatch], test_capability: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a result per request from events sorted by trip, shard and turn. ``step`` is the event's index in its shard."""
    for rows in _rebatch_by_shard(batches):
        trip = np.cumsum(_is_shard_start(rows)) - 1
        events = EventArrays(
            trip,
            *(rows[name].to_numpy() for name in ("booking_id", "kind", "provider_id")),
        )
        results = {name: rows[name] for name in ("turn", "booking_id", "is_copy")} | {
            "step": _positions_within_groups(trip)
        }
        results |= process_events(events, rows["sells"].to_numpy(), test_capability)
        yield from pa.table(results).filter(events.kind > 0).to_batches()


def process_events(
    events: EventArrays, masks: np.ndarray, test_capability: bool
) -> dict[str, np.ndarray]:
    """Process events with dense trip indices and raw provider IDs. ``masks`` holds the kinds each event's provider sells."""
    provider_codes, provider_ids, sells = _encode_providers(events.provider, masks)
    events = events._replace(provider=provider_codes)
    providers = ProviderMasks(
        sells, np.where(test_capability & (sells != UNKNOWN_SERVICES), sells, _ANY_KIND)
    )

    before = provider_codes.copy()
    after = provider_codes.copy()
    is_short_trip = np.bincount(events.trip)[events.trip] <= MAX_LOCKSTEP_EVENTS
    for walk_fn, selected in (
        (walk_in_lockstep, is_short_trip),
        (walk_one_by_one, ~is_short_trip),
    ):
        before[selected], after[selected] = walk_fn(
            EventArrays(*(column[selected] for column in events)), providers
        )
    return {
        "capable": providers.accepts[before] & events.kind > 0,
        "provider_before": provider_ids[before],
        "provider_after": provider_ids[after],
        "sells": sells[after],
    }


def walk_in_lockstep(
    events: EventArrays, providers: ProviderMasks
) -> tuple[np.ndarray, np.ndarray]:
    """Return the booking's provider before and after each event, advancing all trips one request at a time."""
    # Assign each booking a slot. A trip's slots are contiguous and sorted by booking ID.
    booking_order = np.lexsort((events.booking, events.trip))
    adds_booking = events.kind[booking_order] == 0
    slot = np.empty_like(booking_order)
    slot[booking_order] = np.cumsum(adds_booking) - 1
    added_at = booking_order[adds_booking]
    slot_provider = events.provider[added_at]
    n_slots = np.bincount(events.trip[added_at])
    first_slot = np.cumsum(n_slots) - n_slots

    before = events.provider.copy()
    after = events.provider.copy()
    requests = np.flatnonzero(events.kind)
    positions = _positions_within_groups(events.trip[requests])
    for position in range(positions.max(initial=-1) + 1):
        active = requests[positions == position]
        before[active] = slot_provider[slot[active]]
        capable = active[providers.accepts[before[active]] & events.kind[active] > 0]
        request_idx = np.repeat(capable, n_slots[events.trip[capable]])
        candidate_slots = first_slot[
            events.trip[request_idx]
        ] + _positions_within_groups(request_idx)
        candidates = slot_provider[candidate_slots]
        sells_kind = providers.sells[candidates] & events.kind[request_idx] > 0
        is_eligible = (
            sells_kind
            & (candidates != before[request_idx])
            & (added_at[candidate_slots] < request_idx)
        )
        matched, first_match = np.unique(request_idx[is_eligible], return_index=True)
        slot_provider[slot[matched]] = candidates[is_eligible][first_match]
        reassigned = active[events.kind[active] == REASSIGN]
        slot_provider[slot[reassigned]] = events.provider[reassigned]
        after[active] = slot_provider[slot[active]]
    return before, after


def walk_one_by_one(
    events: EventArrays, providers: ProviderMasks
) -> tuple[list[int], list[int]]:
    """Return the same result as ``walk_in_lockstep``, without its quadratic cost in trip length."""
    sells = providers.sells.tolist()
    accepts = providers.accepts.tolist()
    before = []
    after = []
    trip = None
    current_trip_idx = None
    for trip_idx, booking, kind, provider in zip(
        *(column.tolist() for column in events), strict=True
    ):
        if trip_idx != current_trip_idx:
            trip, current_trip_idx = Trip(sells), trip_idx
        current_provider = trip.provider_of[booking] if kind else provider
        if kind == REASSIGN:
            new_provider = provider
        else:
            new_provider = (
                trip.alternative(current_provider, kind)
                if accepts[current_provider] & kind
                else current_provider
            )
        if new_provider != current_provider or not kind:
            trip.assign(booking, new_provider)
        before.append(current_provider)
        after.append(new_provider)
    return before, after


class Trip:
    """Tracks the provider of each booking in a trip. Every operation takes amortized logarithmic time."""

    __slots__ = ("provider_of", "sells", "held", "offers")

    def __init__(self, sells: Sequence[int]):
        self.provider_of = {}
        self.sells = sells  # provider -> bitmask of kinds
        self.held = (
            {}
        )  # provider -> min-heap of its bookings; entries below the top may be stale
        self.offers = (
            {}
        )  # kind -> min-heap of (provider's lowest booking, provider), built lazily

    def assign(self, booking: int, provider: int) -> None:
        """Assign a new or existing booking to ``provider``."""
        previous_provider = self.provider_of.get(booking)
        self.provider_of[booking] = provider
        if previous_provider is not None and self.held[previous_provider][0] == booking:
            previous_heap = self.held[previous_provider]
            while (
                previous_heap
                and self.provider_of[previous_heap[0]] != previous_provider
            ):
                heappop(previous_heap)
            if previous_heap:
                self._offer(previous_heap[0], previous_provider)
        booking_heap = self.held.setdefault(provider, [])
        heappush(booking_heap, booking)
        if self.offers and booking_heap[0] == booking:
            self._offer(booking, provider)

    def alternative(self, current_provider: int, kind: int) -> int:
        """Return the other provider of ``kind`` with the lowest booking ID, or ``current_provider`` if there is none."""
        if kind not in self.offers:
            self.offers[kind] = sorted(
                (heap[0], p)
                for p, heap in self.held.items()
                if heap and self.sells[p] & kind
            )
        candidates = self.offers[kind]
        current_entry = None
        selected = current_provider
        while candidates and selected == current_provider:
            booking, provider = candidates[0]
            booking_heap = self.held[provider]
            if not booking_heap or booking_heap[0] != booking:
                heappop(candidates)
            elif provider == current_provider:
                current_entry = heappop(candidates)
            else:
                selected = provider
        if current_entry:
            heappush(candidates, current_entry)
        return selected

    def _offer(self, booking: int, provider: int) -> None:
        for kind, candidates in self.offers.items():
            if self.sells[provider] & kind:
                heappush(candidates, (booking, provider))


def _encode_providers(
    ids: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode providers: return a code per event, and the ID and mask per code. The last code means no provider."""
    has_provider = masks != NO_PROVIDER
    unique_ids, first_indices, inverse = np.unique(
        ids[has_provider], return_index=True, return_inverse=True
    )
    codes = np.full(len(ids), len(unique_ids))
    codes[has_provider] = inverse
    return (
        codes,
        np.append(unique_ids, 0),
        np.append(masks[has_provider][first_indices], np.int32(NO_PROVIDER)),
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the rows so that no trip shard spans two batches."""
    buffer = []
    for batch in batches:
        last_start = np.flatnonzero(_is_shard_start(batch)).max(initial=0)
        if last_start:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, last_start)]
            ).combine_chunks()
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _is_shard_start(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    trip = rows["trip_id"].to_numpy()
    shard = rows["shard"].to_numpy()
    is_start = np.ones(len(trip), dtype=bool)
    is_start[1:] = (trip[1:] != trip[:-1]) | (shard[1:] != shard[:-1])
    return is_start


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
