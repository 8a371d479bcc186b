"""Schemas and column constraints for the agency's eight tables and four input feeds.

Type conversion, validation, key checks, file formats and load order are all derived from these
declarations, so each constraint is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Subscription tiers, lowest first.
TIERS = ("BASIC", "PLUS", "ELITE")
# Service types (activity, hotel, transport) and the combinations that a provider may sell.
KINDS = ("A", "H", "T")
SERVICE_CODES = ("A", "H", "T", "AH", "AT", "HT", "AHT")


@dataclass(frozen=True)
class Field:
    """A table column and its constraints. Null satisfies every constraint except ``required``."""

    name: str
    type: str
    is_key: bool = False
    required: bool = False
    width: int | None = None  # max characters for a string, max digits for an int
    minimum: int | Decimal | None = None  # both bounds are inclusive
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None  # the table referenced by this foreign key
    fed_by: str | None = None  # the source column in the feed, if its name differs

    @property
    def source(self) -> str:
        """The name of this field's source column in the feed."""
        return self.fed_by or self.name


@dataclass(frozen=True)
class Table:
    """A table definition. ``tag`` is its record type, which identifies its rows in a multi-table feed."""

    name: str
    tag: str
    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> str | None:
        """The primary key column, or None for detail tables."""
        return next((field.name for field in self.fields if field.is_key), None)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


@dataclass(frozen=True)
class Feed:
    """A raw input feed. ``seq`` is the arrival order; the ``selector`` column routes each row to its target table."""

    name: str
    payload: tuple[str, ...]
    selector: str | None = None
    targets: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return ["seq", "received_at", *self.payload]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string. ID columns are bigint; all other payload columns are raw strings."""
        payload_ddl = [
            f"{name} {'bigint' if name.endswith('_id') else 'string'}"
            for name in self.payload
        ]
        return ", ".join(["seq bigint", "received_at timestamp_ntz", *payload_ddl])


PLANS = Table(
    "subscription_plans",
    "plan",
    (
        Field("tier", "string", is_key=True, width=15, allowed=TIERS),
        Field("fee", "decimal(5,2)", minimum=Decimal("0.01")),
        Field("cashback_pct", "int", width=3, minimum=0, maximum=100),
    ),
)
CLIENTS = Table(
    "travellers",
    "client",
    (
        Field("client_id", "bigint", is_key=True),
        Field("last_name", "string", required=True, width=15),
        Field("first_name", "string", required=True, width=15),
        Field("email", "string", required=True, width=50),
        Field("birth_date", "date"),
        Field("city", "string", width=15),
        Field("wallet", "decimal(5,2)", minimum=0),
        Field("tier", "string", width=15, parent="subscription_plans"),
        Field("subscribed_on", "date", required=True),
    ),
)
PROVIDERS = Table(
    "providers",
    "provider",
    (
        Field("provider_id", "bigint", is_key=True),
        Field("name", "string", required=True, width=15),
        Field("services", "string", width=15, allowed=SERVICE_CODES),
    ),
)
TRIPS = Table(
    "trips",
    "trip",
    (
        Field("trip_id", "bigint", is_key=True),
        Field("client_id", "bigint", parent="travellers"),
    ),
)
BOOKINGS = Table(
    "bookings",
    "booking",
    (
        Field("booking_id", "bigint", is_key=True),
        Field("booked_at", "timestamp_ntz", required=True),
        Field("price", "decimal(8,2)", minimum=0),
        Field("adults", "int", width=3, minimum=1),
        Field("children", "int", width=3, minimum=0),
        Field("trip_id", "bigint", parent="trips"),
        Field("provider_id", "bigint", parent="providers"),
    ),
)
ACTIVITIES = Table(
    "activity_bookings",
    "A",
    (
        Field("booking_id", "bigint", parent="bookings"),
        Field("activity_date", "date", required=True, fed_by="first_date"),
        Field("address", "string", required=True, width=200, fed_by="first_address"),
    ),
)
HOTELS = Table(
    "hotel_bookings",
    "H",
    (
        Field("booking_id", "bigint", parent="bookings"),
        Field("departure_date", "date", required=True, fed_by="first_date"),
        Field("arrival_date", "date", required=True, fed_by="second_date"),
        Field("address", "string", required=True, width=200, fed_by="first_address"),
    ),
)
TRANSPORTS = Table(
    "transport_bookings",
    "T",
    (
        Field("booking_id", "bigint", parent="bookings"),
        Field("departure_date", "date", required=True, fed_by="first_date"),
        Field("return_date", "date", required=True, fed_by="second_date"),
        Field(
            "departure_address",
            "string",
            required=True,
            width=200,
            fed_by="first_address",
        ),
        Field(
            "return_address",
            "string",
            required=True,
            width=200,
            fed_by="second_address",
        ),
    ),
)

MASTER_TABLES = (PLANS, CLIENTS, PROVIDERS, TRIPS)
DETAIL_TABLES = (ACTIVITIES, HOTELS, TRANSPORTS)
# Parent tables load before child tables. The order of the detail tables determines which moves are applied.
DETAIL_LOAD_ORDER = (TRANSPORTS, HOTELS, ACTIVITIES)
LOAD_ORDER = (*MASTER_TABLES, BOOKINGS, *DETAIL_LOAD_ORDER)
# Child tables come before their parent tables.
TEARDOWN_ORDER = (
    ACTIVITIES,
    TRANSPORTS,
    HOTELS,
    BOOKINGS,
    TRIPS,
    PROVIDERS,
    CLIENTS,
    PLANS,
)
TABLES = {table.name: table for table in LOAD_ORDER}

MASTER_FEED = Feed(
    "master_feed",
    (
        "entity",
        "client_id",
        "provider_id",
        "trip_id",
        "tier",
        "fee",
        "cashback_pct",
        "last_name",
        "first_name",
        "email",
        "birth_date",
        "city",
        "wallet",
        "subscribed_on",
        "name",
        "services",
    ),
    selector="entity",
    targets=MASTER_TABLES,
)
BOOKING_FEED = Feed("booking_feed", tuple(BOOKINGS.columns), targets=(BOOKINGS,))
DETAIL_FEED = Feed(
    "detail_feed",
    (
        "kind",
        "booking_id",
        "first_date",
        "second_date",
        "first_address",
        "second_address",
    ),
    selector="kind",
    targets=DETAIL_TABLES,
)
UPDATE_FEED = Feed(
    "update_feed",
    ("column_name", "client_id", "booking_id", "wallet", "tier", "provider_id"),
)

# This order breaks ties between rows from different insert feeds with the same ``seq``.
INSERT_FEEDS = (MASTER_FEED, BOOKING_FEED, DETAIL_FEED)
FEEDS = {feed.name: feed for feed in (*INSERT_FEEDS, UPDATE_FEED)}


def get_feed_for_table(table: Table) -> Feed:
    """Return the insert feed that targets ``table``."""
    return next(feed for feed in INSERT_FEEDS if table in feed.targets)


def quarantine_table_name(source: Table | Feed) -> str:
    """Return the name of the quarantine table for rows rejected from ``source``."""
    return f"quarantine_{source.name}"
