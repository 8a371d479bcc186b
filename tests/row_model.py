"""The load rules applied to one row at a time, as plainly as possible, to compare the jobs with."""

from __future__ import annotations

import re
from contextlib import suppress
from copy import deepcopy
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tripledger.schema import FEEDS, TABLES, Field, Table

WALLET_CAP = Decimal("999.99")
CENT = Decimal("0.01")
MAX_VALUE_BY_TYPE = {
    "int": Decimal(999),
    "decimal(5,2)": WALLET_CAP,
    "decimal(8,2)": Decimal("999999.99"),
}
RANGE_CHECKS = {
    "fee": lambda value: value > 0,
    "cashback_pct": lambda value: 0 <= value <= 100,
    "wallet": lambda value: value >= 0,
    "price": lambda value: value >= 0,
    "adults": lambda value: value > 0,
    "children": lambda value: value >= 0,
}


def convert(field: Field, raw):
    """The stored value for raw feed input. Raises ValueError if it breaks a rule."""
    if raw is None or raw == "":
        if field.required or field.is_key:
            raise ValueError("missing")
        return None
    if field.type == "bigint":
        return raw
    if field.type == "string":
        if len(raw) > field.width or (field.allowed and raw not in field.allowed):
            raise ValueError("too long or not listed")
        return raw
    shape = {
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp_ntz": r"\d{4}-\d\d-\d\d( (?!24)\d\d:\d\d:\d\d)?",
    }
    if not re.fullmatch(shape.get(field.type, r"[+-]?\d+(\.\d+)?"), raw, re.ASCII):
        raise ValueError("malformed")
    if field.type in shape:
        return (date if field.type == "date" else datetime).fromisoformat(raw)
    number = Decimal(raw).quantize(
        MAX_VALUE_BY_TYPE[field.type], ROUND_HALF_UP, Context(prec=len(raw) + 3)
    )
    if abs(number) > MAX_VALUE_BY_TYPE[field.type] or not RANGE_CHECKS[field.name](
        number
    ):
        raise ValueError("too wide or out of range")
    return int(number) if field.type == "int" else number


class AgencyModel:
    """The eight tables in memory."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {name: deepcopy(tables.get(name, [])) for name in TABLES}
        self.rejected = {name: {} for name in FEEDS}

    def find(self, table: str, key) -> dict:
        """The row with this key, or an empty one."""
        return next(
            (row for row in self.tables[table] if row[TABLES[table].key] == key), {}
        )

    def offer(self, feed: str, raw: dict) -> None:
        """Insert a feed row with its side effects, or note under its ``seq`` why it is rejected."""
        table = get_target_table(feed, raw)
        try:
            if table is None:
                raise ValueError("no target")
            self.insert(
                table,
                {
                    field.name: convert(field, raw.get(field.source))
                    for field in table.fields
                },
            )
        except ValueError as refusal:
            self.rejected[feed][raw["seq"]] = str(refusal)

    def insert(self, table: Table, row: dict) -> None:
        """Add a valid row with its side effects, or raise ValueError with the reason for refusing it."""
        references = (
            field for field in table.foreign_keys if row[field.name] is not None
        )
        dangling = [
            field.name
            for field in references
            if not self.find(field.parent, row[field.name])
        ]
        if not table.key:
            booking = self.find("bookings", row["booking_id"])
            seller = self.find("providers", booking.get("provider_id"))
            if not seller:
                raise ValueError("no_provider" if booking else "no_booking")
            if seller["services"] is not None and table.tag not in seller["services"]:
                raise ValueError("not_capable")
            self.consolidate(booking, table.tag)
        elif "provider_id" in dangling:
            raise ValueError("unknown_provider")
        elif table.name == "bookings" and not self.find(
            "subscription_plans", self.owner_of(row).get("tier")
        ):
            raise ValueError("no_owner")
        elif dangling:
            raise ValueError("unknown_parent")
        elif self.find(table.name, row[table.key]):
            raise ValueError("duplicate")
        elif table.name == "bookings":
            self.credit(row)
        self.tables[table.name].append(row)

    def update(self, raw: dict) -> dict:
        """Apply a row of the update feed and return the row that it changed, or an empty one if it is refused."""
        column = raw["column_name"]
        table = TABLES["bookings" if column == "provider_id" else "travellers"]
        if column in ("wallet", "tier", "provider_id") and (
            row := self.find(table.name, raw.get(table.key))
        ):
            with suppress(ValueError):
                value = convert(table[column], raw.get(column))
                parent = table[column].parent
                if value is None or not parent or self.find(parent, value):
                    row[column] = value
                    return row
        return {}

    def owner_of(self, booking: dict) -> dict:
        return self.find(
            "travellers", self.find("trips", booking["trip_id"]).get("client_id")
        )

    def credit(self, booking: dict) -> None:
        owner = self.owner_of(booking)
        plan = self.find("subscription_plans", owner.get("tier"))
        if not plan:
            raise ValueError("no owner")
        if None in (owner["wallet"], booking["price"], plan["cashback_pct"]):
            owner["wallet"] = None
        else:
            balance = owner["wallet"] + booking["price"] * plan["cashback_pct"] / 100
            owner["wallet"] = min(WALLET_CAP, balance.quantize(CENT, ROUND_HALF_UP))

    def consolidate(self, booking: dict, kind: str) -> None:
        candidates = [
            (other["booking_id"], other["provider_id"])
            for other in self.tables["bookings"]
            if booking["trip_id"] is not None
            and other["trip_id"] == booking["trip_id"]
            and other["provider_id"] != booking["provider_id"]
            and kind
            in (self.find("providers", other["provider_id"]).get("services") or "")
        ]
        if candidates:
            booking["provider_id"] = min(candidates)[1]


def get_target_table(feed: str, raw: dict) -> Table | None:
    tag = raw.get(FEEDS[feed].selector) if FEEDS[feed].selector else "booking"
    return next((table for table in FEEDS[feed].targets if table.tag == tag), None)


def replay_feeds(
    tables: dict[str, list[dict]], feeds=("master_feed", "booking_feed", "detail_feed")
) -> AgencyModel:
    """The agency after the rows of ``feeds`` in arrival order."""
    agency = AgencyModel(tables)
    for feed, raw in sorted(
        ((feed, raw) for feed in feeds for raw in tables[feed]),
        key=lambda entry: entry[1]["seq"],
    ):
        agency.offer(feed, raw)
    return agency


def load_parents_first(tables: dict[str, list[dict]]) -> AgencyModel:
    """The agency after the three insert feeds, taken one target table at a time."""
    agency = AgencyModel(tables)
    for table in (None, *TABLES.values()):
        for feed in ("master_feed", "booking_feed", "detail_feed"):
            for raw in sorted(tables[feed], key=lambda row: row["seq"]):
                if get_target_table(feed, raw) is table:
                    agency.offer(feed, raw)
    return agency


def replay_with_updates(
    tables: dict[str, list[dict]],
) -> tuple[AgencyModel, list[tuple]]:
    """The agency after all four feeds in arrival order, and each row's verdict, wallet, tier and provider."""
    agency, effects = AgencyModel(tables), []
    log = {
        (raw["seq"], rank): (feed, raw)
        for rank, feed in enumerate(FEEDS)
        for raw in tables.get(feed, [])
    }
    for (seq, _), (feed, raw) in sorted(log.items()):
        shown, rejected = {}, agency.rejected[feed]
        if feed != "update_feed":
            agency.offer(feed, raw)
        elif not (shown := agency.update(raw)):
            rejected[seq] = "refused"
        if feed == "booking_feed" and seq not in rejected:
            shown = agency.owner_of(raw)
        if feed == "detail_feed" and seq not in rejected:
            shown = agency.find("bookings", raw["booking_id"])
        effects.append(
            (
                feed,
                seq,
                seq not in rejected,
                *map(shown.get, ("wallet", "tier", "provider_id")),
            )
        )
    return agency, effects
