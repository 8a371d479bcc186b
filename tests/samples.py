"""Test data builders. All people, addresses and invalid values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tripledger.schema import DETAIL_TABLES, FEEDS, SERVICE_CODES, TABLES, TIERS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
}
DAY = date(2023, 6, 1)
RECEIVED_AT = datetime(2023, 10, 1)
PLANS = [
    {"tier": "BASIC", "fee": Decimal(10), "cashback_pct": 2},
    {"tier": "PLUS", "fee": Decimal(20), "cashback_pct": 5},
    {"tier": "ELITE", "fee": Decimal(30), "cashback_pct": 10},
]
EDGE_CASE_TEXTS = (
    "NULL",
    " outer spaces ",
    "l'anse d'en bas'), NULL",
    'entrée "B", 2e',
    "back\\slash\\",
    "\\N",
    "two\nlines",
    "cr\r\nlf\r",
    "tab\t;);",
    "🧭 東口",
    "x\n-- no remark\nprompt neither",
    "x\nINSERT INTO trips VALUES (7, NULL);\nINSERT INTO y",
    '"',
    "#",
)


def write_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table and feed. Missing tables are written empty and missing values as null."""
    for name, definition in (TABLES | FEEDS).items():
        columns = (column.split(" ") for column in definition.ddl.split(", "))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_decimal(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def client(
    client_id: int, tier: str | None = "BASIC", wallet: str | None = "0", **others
) -> dict:
    return {
        "client_id": client_id,
        "last_name": f"Lénard{client_id}",
        "first_name": f"Zoé{client_id}",
        "email": f"c{client_id}@mail.example",
        "birth_date": None,
        "city": None,
        "wallet": to_decimal(wallet),
        "tier": tier,
        "subscribed_on": DAY,
    } | others


def provider(provider_id: int, services: str | None) -> dict:
    return {
        "provider_id": provider_id,
        "name": f"Seller {provider_id}",
        "services": services,
    }


def trip(trip_id: int, client_id: int | None) -> dict:
    return {"trip_id": trip_id, "client_id": client_id}


def booking(
    booking_id: int,
    trip_id: int | None,
    provider_id: int | None = None,
    price="100",
    **others,
) -> dict:
    return {
        "booking_id": booking_id,
        "booked_at": datetime(2023, 5, 15),
        "price": to_decimal(price),
        "adults": 1,
        "children": 0,
        "trip_id": trip_id,
        "provider_id": provider_id,
    } | others


def detail(
    kind: str,
    booking_id: int | None,
    address: str = "1 quai Vert",
    first_date: date = DAY,
    second_date: date = DAY,
) -> dict:
    """Build a stored row of the detail table for ``kind``."""
    values = {
        "booking_id": booking_id,
        "first_date": first_date,
        "second_date": second_date,
    }
    table = next(table for table in DETAIL_TABLES if table.tag == kind)
    return {field.name: values.get(field.source, address) for field in table.fields}


def detail_request(kind: str | None, booking_id: int | None, **others) -> dict:
    """Build a valid detail feed row."""
    defaults = {
        "first_date": DAY,
        "second_date": DAY,
        "first_address": "Quai",
        "second_address": "Gare",
    }
    return {"kind": kind, "booking_id": booking_id} | defaults | others


def feed(*rows: dict, first_seq: int = 1) -> list[dict]:
    """Convert rows to feed format: add ``seq`` and ``received_at``, and cast other non-id values to strings."""

    def to_raw_value(name: str, value):
        return (
            value
            if value is None or name.endswith("_id") or name in ("seq", "received_at")
            else str(value)
        )

    return [
        {"seq": seq, "received_at": RECEIVED_AT}
        | {name: to_raw_value(name, value) for name, value in row.items()}
        for seq, row in enumerate(rows, start=first_seq)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small random dataset with nulls, duplicates, dangling foreign keys, hot keys and malformed text.

    The feeds have overlapping ``seq`` values, deliver child rows before their parents and supply a missing plan.
    """
    rng = Random(seed)

    def maybe_replace(default, *alternatives, probability: float = 0.1):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_key(max_id: int) -> int | None:
        """Return a nullable id up to ``max_id``, skewed so that about a third are the hot key 1."""
        return maybe_replace(
            maybe_replace(rng.randint(-2, max_id), 1, probability=0.33),
            None,
            probability=0.05,
        )

    def random_timestamp() -> datetime:
        default = datetime(2020, 1, 1) + timedelta(hours=rng.randrange(35_000))
        edge_cases = (
            datetime(2023, 1, 1),
            datetime(2022, 12, 31, 23, 59, 59),
            datetime(2023, 3, 12, 2, 30),
        )
        return maybe_replace(
            default,
            *edge_cases,
            datetime(2031, 1, 1),
            datetime(1990, 5, 15),
            probability=0.3,
        )

    def random_price() -> str | None:
        return maybe_replace(
            f"{rng.randrange(200_000) / 100:.2f}",
            None,
            "0",
            "0.25",
            "5000",
            "999999.99",
        )

    def random_date() -> date:
        return maybe_replace(
            DAY + timedelta(rng.randrange(3)),
            date(1, 1, 1),
            date(1582, 10, 10),
            date(9999, 12, 31),
        )

    def fuzz_number(default) -> str | None:
        edge_cases = (
            "",
            None,
            "-1",
            "-0.004",
            "0.4",
            "1e3",
            " 5",
            "7\n",
            "1,5",
            ".5",
            "5.",
            "１",
            "9" * 50,
        )
        return maybe_replace(
            default,
            *edge_cases,
            "+2.5",
            "999.995",
            "0" * 45 + "1.00" + "4" * 45,
            probability=0.08,
        )

    def fuzz_datetime(default) -> str | None:
        edge_cases = (
            "",
            None,
            "2023",
            "2023-02-30",
            "0000-01-01",
            "2023-1-5",
            "2023-11-08\n",
            "2023-11-08 24:00:00",
        )
        return maybe_replace(
            default,
            *edge_cases,
            "2024-02-29",
            "2023-11-08T09:41:07",
            "2023-11-08 09:41:07",
            probability=0.08,
        )

    def fuzz_text(default: str, width: int) -> str | None:
        return maybe_replace(
            default,
            "",
            None,
            " ",
            "🧭" * width,
            "e\u0301" * (width // 2 + 1),
            probability=0.06,
        )

    def random_client(client_id: int | None) -> dict:
        return client(
            client_id,
            maybe_replace(rng.choice(TIERS), None),
            maybe_replace(
                f"{rng.randrange(50_000) / 100:.2f}",
                None,
                "999.99",
                "999.98",
                probability=0.25,
            ),
            last_name=rng.choice(("Brun", "brun", "NULL", " Brun")),
            first_name=rng.choice(("Aël", "D'Or")),
            email=rng.choice((" {}", "{}", "{}\t")).format(
                rng.choice("abcdeABCDEéÉfghij") + "@mail.example"
            ),
            birth_date=maybe_replace(random_date(), None, probability=0.4),
            city=maybe_replace("Anse", None, "", probability=0.3),
        )

    def random_provider(provider_id: int | None) -> dict:
        return provider(
            provider_id, maybe_replace(rng.choice(SERVICE_CODES + ("AHT", "HT")), None)
        )

    def random_booking(booking_id: int | None) -> dict:
        party_size = {
            "adults": maybe_replace(rng.randint(1, 4), None, 999),
            "children": maybe_replace(0, None, 3),
        }
        return booking(
            booking_id,
            random_key(44),
            random_key(13),
            random_price(),
            booked_at=random_timestamp(),
            **party_size,
        )

    def make_master_row() -> dict:
        valid_entity = rng.choice(
            ("plan", "client", "client", "provider", "trip", "trip")
        )
        entity = maybe_replace(valid_entity, None, "Trip", probability=0.04)
        row = (
            random_client(random_key(30))
            | random_provider(random_key(15))
            | {"entity": entity, "trip_id": random_key(50)}
        )
        return row | {
            "tier": maybe_replace(row["tier"], "", "elite", "ELITE INTERNATIONAL"),
            "services": maybe_replace(row["services"], "", "HA", "T "),
            "fee": fuzz_number("9.90"),
            "cashback_pct": fuzz_number(maybe_replace("7", "100.4", "101")),
            "wallet": fuzz_number(row["wallet"]),
            "subscribed_on": fuzz_datetime(DAY),
            "birth_date": fuzz_datetime(row["birth_date"]),
            "last_name": fuzz_text("Roc", 15),
            "name": fuzz_text("Azur", 15),
        }

    def make_booking_row() -> dict:
        row = random_booking(
            maybe_replace(
                maybe_replace(rng.randint(130, 300), 200, probability=0.3), None, -5
            )
        )
        numbers = {
            name: fuzz_number(row[name]) for name in ("price", "adults", "children")
        }
        return row | numbers | {"booked_at": fuzz_datetime(row["booked_at"])}

    def make_detail_row() -> dict:
        kind = maybe_replace(
            rng.choice("AHT"), None, "", "h", "AH", "%", probability=0.05
        )
        booking_id = maybe_replace(
            rng.randint(-5, 220), 1, 2, 200, None, probability=0.3
        )
        address = fuzz_text(rng.choice(EDGE_CASE_TEXTS), 200)
        dates = {
            "first_date": fuzz_datetime(random_date()),
            "second_date": fuzz_datetime(random_date()),
        }
        return detail_request(kind, booking_id, first_address=address, **dates)

    def make_update_row() -> dict:
        return {
            "column_name": maybe_replace(
                rng.choice(("wallet", "tier", "provider_id")), None, "Tier"
            ),
            "client_id": random_key(25),
            "booking_id": random_key(170),
            "wallet": maybe_replace(fuzz_number(rng.randrange(1100)), None, ""),
            "tier": maybe_replace(rng.choice(TIERS), None, "", "plus", probability=0.3),
            "provider_id": random_key(13),
        }

    def make_detail_table(kind: str) -> list[dict]:
        booking_ids = (maybe_replace(rng.randint(-2, 155), None) for _ in range(60))
        rows = [
            detail(
                kind,
                booking_id,
                rng.choice(EDGE_CASE_TEXTS),
                random_date(),
                random_date(),
            )
            for booking_id in booking_ids
        ]
        return rows + rows[:5] + rows[5:7] * rng.randint(10, 11)

    def make_feed(make_row, n_rows: int) -> list[dict]:
        seqs = rng.sample(range(-20, 500), n_rows)
        arrival_metadata = (
            {"seq": seq, "received_at": RECEIVED_AT + timedelta(hours=seq // 2 * 8)}
            for seq in seqs
        )
        return feed(*(make_row() | metadata for metadata in arrival_metadata))

    updates = make_feed(make_update_row, 150)
    return {
        "subscription_plans": [
            PLANS[0],
            PLANS[1] | {"cashback_pct": maybe_replace(5, None, probability=0.3)},
        ],
        "travellers": [
            client(1),
            *(
                random_client(client_id)
                for client_id in range(-2, 21)
                if client_id != 1
            ),
        ],
        "providers": [random_provider(provider_id) for provider_id in range(-2, 11)],
        "trips": [
            trip(1, 1),
            *(
                trip(trip_id, random_key(23))
                for trip_id in range(-2, 41)
                if trip_id != 1
            ),
        ],
        "bookings": [
            random_booking(booking_id) for booking_id in rng.sample(range(-2, 150), 152)
        ],
        **{table.name: make_detail_table(table.tag) for table in DETAIL_TABLES},
        "master_feed": make_feed(make_master_row, 200),
        "booking_feed": make_feed(make_booking_row, 250),
        "detail_feed": make_feed(make_detail_row, 300),
        "update_feed": updates + updates[:20],
    }
