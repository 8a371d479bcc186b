"""Scripts read one character at a time and run one statement at a time, to compare the jobs with."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter

from tests.row_model import AgencyModel, convert
from tripledger.schema import TABLES, TIERS, Field, Table

NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
TOKEN_PATTERN = re.compile(
    rf"--[^\n]*|/\*.*?(?:\*/|\Z)|'(?:[^']|'')*+(?:'|\Z)|{NUMBER_PATTERN}(?!\w)|\w+|.",
    re.DOTALL | re.ASCII,
)
SKIPPED_LINE_PATTERN = re.compile(
    r"(?<![^\n])[ \t]*(prompt|set|column)(?=[ \t\r\n]|\Z)[^\n]*",
    re.IGNORECASE | re.ASCII,
)
BLOCK_START_PATTERN = re.compile(
    r"begin|declare|create (or replace )?(procedure|function|trigger)",
    re.IGNORECASE | re.ASCII,
)
SLASH_LINE_PATTERN = re.compile(r"\n[ \t\r]*/[ \t\r]*(?=\n|\Z)")


def is_blank(token: str) -> bool:
    return token in " \t\r\n" or token[:2] in ("--", "/*")


def split_statements(
    text: str, blocks: bool = False
) -> Iterator[tuple[int, list[str] | str]]:
    """Each statement's line, counted from 0, and its tokens. A block has 'refresh' or 'skipped' in their place."""
    at, line, first_line, tokens = 0, 0, 0, []
    while at < len(text):
        skipped = None if tokens else SKIPPED_LINE_PATTERN.match(text, at)
        token = (skipped or TOKEN_PATTERN.match(text, at))[0]
        if not (skipped or is_blank(token) or (token == ";" and not tokens)):
            first_line = first_line if tokens else line
            tokens.append(token)
        at, line = at + len(token), line + token.count("\n")
        if (
            blocks
            and len(tokens) < 5
            and BLOCK_START_PATTERN.fullmatch(" ".join(tokens))
        ):
            slash = SLASH_LINE_PATTERN.search(text, at)
            body_end, end = slash.span() if slash else (len(text), len(text))
            words = [
                own.lower()
                for own in tokens + TOKEN_PATTERN.findall(text[at:body_end])
                if not is_blank(own)
            ]
            yield first_line, (
                "refresh"
                if slash and words == ["begin", "refresh_tiers", ";", "end", ";"]
                else "skipped"
            )
            at, line, tokens = end, line + text.count("\n", at, end), []
        elif tokens and (token == ";" or at == len(text)):
            yield first_line, tokens
            tokens = []


def parse_insert(tokens: list[str]) -> tuple[Table | None, list[str | None]]:
    """The table and the values' text of a well-formed insert."""
    words = [token.lower() for token in tokens]
    table = TABLES.get("".join(words[2:3]))
    if not table or words[:5] + words[6::2] + words[-1:] != [
        *("insert", "into", table.name, "values", "("),
        *[","] * (len(table.fields) - 1),
        *(")", ";"),
    ]:
        return None, []
    literals = tokens[5:-2:2]
    if not all(
        re.fullmatch(f"(?is)null|{NUMBER_PATTERN}|'.*'", literal)
        for literal in literals
    ):
        return None, []
    texts = [
        None if own.lower() == "null" else own.removeprefix("'").removesuffix("'")
        for own in literals
    ]
    return table, [text and text.replace("''", "'") for text in texts]


def cast_value(field: Field, text: str | None):
    if field.type != "bigint" or not text:
        return convert(field, text)
    if (
        not re.fullmatch(NUMBER_PATTERN, text)
        or not -(2**63) <= (number := Decimal(text).to_integral(ROUND_HALF_UP)) < 2**63
    ):
        raise ValueError("no id")
    return int(number)


def effects(
    agency: AgencyModel, table: Table | None, values: list[str | None]
) -> tuple:
    """Run an insert: its outcome, first value, characters, wallet and provider."""
    row = None
    try:
        if table is None:
            return "unreadable", None, None, None, None
        row = {
            field.name: cast_value(field, text)
            for field, text in zip(table.fields, values, strict=True)
        }
        agency.insert(table, row)
    except ValueError as refusal:
        return str(refusal) if row else "invalid", None, None, None, None
    n_chars = sum(len(value) for value in row.values() if isinstance(value, str))
    wallet = agency.owner_of(row)["wallet"] if table.name == "bookings" else None
    provider_id = (
        None if table.key else agency.find("bookings", row["booking_id"])["provider_id"]
    )
    return "accepted", str(row[table.columns[0]]), n_chars, wallet, provider_id


def refresh_tiers(agency: AgencyModel) -> tuple[str, int | None]:
    """Reset the tiers by the spend since 2023, unless one has no plan: the outcome, and how many changed."""
    spend = Counter()
    clients = agency.tables["travellers"]
    owners = {row["trip_id"]: row["client_id"] for row in agency.tables["trips"]}
    for row in agency.tables["bookings"]:
        spend[owners.get(row["trip_id"])] += (row["price"] or 0) * (
            row["booked_at"].year >= 2023
        )
    earned = [
        TIERS[(spend[row["client_id"]] > 5000) + (spend[row["client_id"]] > 10_000)]
        for row in clients
    ]
    if not all(agency.find("subscription_plans", tier) for tier in set(earned)):
        return "failed", None
    n_changed = sum(
        row["tier"] != tier for row, tier in zip(clients, earned, strict=True)
    )
    for row, tier in zip(clients, earned, strict=True):
        row["tier"] = tier
    return "refreshed", n_changed


def run_scripts(
    lines: list[dict], blocks: bool = False, tables: dict | None = None
) -> tuple[AgencyModel, list[tuple]]:
    """The agency that the scripts make from ``tables`` or from nothing, and a row for each statement."""
    agency, rows = AgencyModel(tables or {}), []
    for script_id, own in groupby(
        sorted(lines, key=itemgetter("script_id", "line_id")), itemgetter("script_id")
    ):
        line_ids, texts = zip(
            *((line["line_id"], line["line"]) for line in own), strict=True
        )
        for position, (line, tokens) in enumerate(
            split_statements("\n".join(texts), blocks), start=1
        ):
            place = script_id, position, line_ids[line]
            if isinstance(tokens, str):
                outcome, n_changed = (
                    refresh_tiers(agency) if tokens == "refresh" else ("skipped", None)
                )
                rows.append((*place, None, outcome, None, None, None, None, n_changed))
            else:
                table, values = parse_insert(tokens)
                rows.append(
                    (
                        *place,
                        table and table.name,
                        *effects(agency, table, values),
                        None,
                    )
                )
    return agency, rows
