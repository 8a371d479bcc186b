"""Admission rules that determine which incoming rows are accepted into the stored tables.

The outcomes match those of inserting rows one at a time in ``seq`` order, but are computed with
joins: only key uniqueness depends on other rows of the same table, and for each key the first row
that passes every other check is accepted.

Each screening result is materialized once, because the accepted rows, the quarantined rows and the
side effects are all derived from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns, union_all
from tripledger.functions.conversion import converted
from tripledger.functions.logic import first_true_name, is_true
from tripledger.functions.money import cashback
from tripledger.operators.consolidation import consolidate, consolidate_between_updates
from tripledger.operators.lookups import (
    FullTableLookup,
    found,
    look_up,
    look_up_owner,
    look_up_provider,
    build_working_set,
)
from tripledger.operators.validation import (
    NO_TARGET,
    complete_validation,
    quarantine_rows,
    filter_by_target,
    to_table_rows,
    validate,
    value_of,
)
from tripledger.scaling.sieves import held_back, build_bloom_filter, sifted
from tripledger.scaling.sizes import (
    is_broadcastable,
    has_tiny_sources,
    repartition_small_batch,
)
from tripledger.scaling.skew import (
    dedup_partition_key,
    flag_first_occurrences,
    has_hot_keys,
)
from tripledger.schema import (
    BOOKING_FEED,
    BOOKINGS,
    DETAIL_FEED,
    DETAIL_TABLES,
    MASTER_FEED,
    PLANS,
    PROVIDERS,
    TABLES,
    Feed,
    Table,
)
from tripledger.sources.scratch import materialize

ACCEPTED = "accepted"

# Joins rows to their parent tables. Returns the joined rows and the rejection conditions, keyed by reason.
ParentCheck = Callable[[DataFrame, Database], tuple[DataFrame, dict[str, Column]]]


def is_accepted() -> Column:
    """Return a condition that is true for accepted rows."""
    return F.col("outcome") == ACCEPTED


def resolve_outcome(rejection_rules: dict[str, Column]) -> Column:
    """Return the first matching rejection reason, or 'accepted' if none matches."""
    return F.coalesce(first_true_name(rejection_rules), F.lit(ACCEPTED))


@dataclass(frozen=True, eq=False)
class ScreeningResult:
    """Validated feed rows with an ``outcome`` column holding 'accepted' or the rejection reason."""

    feed: Feed
    rows: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """The screened rows, for callers that do not need the side-effect columns."""
        return self.rows

    @property
    def effects(self) -> DataFrame:
        """The screened rows, for callers that need only ``seq``, ``booking_id``, ``outcome`` and the side effects."""
        return self.rows

    def accepted(self, table: Table, *extra_columns: Column | str) -> DataFrame:
        """Return the accepted rows for ``table``, cast to its schema, with ``extra_columns`` appended."""
        rows = self.rows if extra_columns else self.outcomes
        return to_table_rows(
            filter_by_target(rows.where(is_accepted()), table), table, *extra_columns
        )

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and rejection reasons."""
        return quarantine_rows(
            self.outcomes.where(~is_accepted()), self.feed, F.col("outcome")
        )


@dataclass(frozen=True, eq=False)
class SplitScreeningResult(ScreeningResult):
    """A screening result that holds values and side effects separately. Only reading ``rows`` joins them."""

    sifted_rows: DataFrame
    verdicts: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return self.sifted_rows

    @property
    def effects(self) -> DataFrame:
        return self.verdicts


def screen_master(
    db: Database, feed_rows: DataFrame, table: Table, *, small: bool
) -> ScreeningResult:
    """Screen master feed rows for plans, clients, providers or trips. ``small`` means they are broadcastable."""

    def check_parents(
        rows: DataFrame, lookup_db: Database
    ) -> tuple[DataFrame, dict[str, Column]]:
        rejection_rules = {}
        for field in table.foreign_keys:
            parent = TABLES[field.parent]
            rows = look_up(rows, lookup_db, parent)
            rejection_rules[f"unknown_{field.name.removesuffix('_id')}"] = converted(
                field
            ).isNotNull() & ~found(parent)
        return rows, rejection_rules

    screened = _screen_keyed(
        db, filter_by_target(feed_rows, table), table, check_parents, small
    )
    return ScreeningResult(MASTER_FEED, materialize(screened))


def screen_bookings(
    db: Database, feed_rows: DataFrame, tier_updates: DataFrame | None = None
) -> ScreeningResult:
    """Screen bookings, adding ``client_id``, ``tier``, ``opening_wallet`` and ``cashback`` to accepted rows."""

    def check_parents(
        rows: DataFrame, lookup_db: Database
    ) -> tuple[DataFrame, dict[str, Column]]:
        rejection_rules = {
            "unknown_provider": F.isnotnull("provider_id") & ~found(PROVIDERS),
            "no_owner": ~found(PLANS),
        }
        return (
            look_up_owner(look_up(rows, lookup_db, PROVIDERS), lookup_db, tier_updates),
            rejection_rules,
        )

    accepted = is_accepted()
    cashback_columns = {
        "client_id": F.when(accepted, F.col("client_id")),
        "cashback": F.when(
            accepted, cashback(value_of(BOOKINGS["price"]), F.col("cashback_pct"))
        ),
    }
    screened = _screen_keyed(
        db, feed_rows, BOOKINGS, check_parents, is_broadcastable(feed_rows)
    )
    return ScreeningResult(
        BOOKING_FEED,
        materialize(screened.withColumns(cashback_columns).drop("cashback_pct")),
    )


def screen_details(
    db: Database,
    feed_rows: DataFrame,
    turn: Column | None = None,
    provider_updates: DataFrame | None = None,
) -> ScreeningResult:
    """Screen activity, hotel and transport rows, adding the columns from ``compute_detail_outcomes``."""
    detail_outcomes = compute_detail_outcomes(db, feed_rows, turn, provider_updates)
    return ScreeningResult(
        DETAIL_FEED, materialize(_with_outcomes(feed_rows, detail_outcomes, turn))
    )


def screen_details_split(
    db: Database,
    feed_rows: DataFrame,
    turn: Column | None = None,
    provider_updates: DataFrame | None = None,
) -> ScreeningResult:
    """Variant of ``screen_details`` for loads that read row values and provider moves separately.

    If given, ``turn`` must contain a ``seq`` field. For a large feed, only rows that match a Bloom filter of
    the rejected ``turn`` values are shuffled and materialized. The rest are known to be accepted and go
    directly from the feed to their tables.
    """
    if is_broadcastable(feed_rows):
        return screen_details(db, feed_rows, turn, provider_updates)
    detail_outcomes = materialize(
        compute_detail_outcomes(db, feed_rows, turn, provider_updates)
    ).where(F.isnotnull("turn"))
    bloom_filter = materialize(
        build_bloom_filter(detail_outcomes.where(~is_accepted()), "turn")
    )
    raw_rows = _with_processing_order(feed_rows, turn).where(F.isnotnull("turn"))
    matched_outcomes = sifted(
        detail_outcomes.select("turn", "faults", "outcome"), bloom_filter, "turn"
    )
    possibly_rejected = materialize(
        _with_outcomes(
            sifted(raw_rows, bloom_filter, "turn").drop("turn"), matched_outcomes, turn
        ).drop("turn")
    )
    known_accepted = held_back(raw_rows, bloom_filter, "turn").select(
        *feed_rows.columns, *literal_columns(faults="", outcome=ACCEPTED)
    )
    return SplitScreeningResult(
        DETAIL_FEED,
        rows=_with_outcomes(feed_rows, detail_outcomes, turn),
        sifted_rows=possibly_rejected.unionByName(
            complete_validation(known_accepted, *DETAIL_TABLES)
        ),
        verdicts=detail_outcomes.withColumn(
            "seq", F.col("turn" if turn is None else "turn.seq")
        ),
    )


def compute_detail_outcomes(
    db: Database,
    feed_rows: DataFrame,
    turn: Column | None = None,
    provider_updates: DataFrame | None = None,
) -> DataFrame:
    """Return each detail row's ``turn``, ``booking_id``, ``faults``, ``outcome``, and its move's ``step`` and providers.

    Rows are ordered by the unique expression ``turn``, which defaults to ``seq``. Whether the provider
    sells a row's kind depends on the moves caused by earlier rows, so that check runs during
    consolidation. The provider columns are null for rejected rows. Address columns are kept out of the joins.
    """
    rejection_reason = first_true_name(
        {
            "invalid": F.col("faults") != "",
            "no_booking": ~found(BOOKINGS),
            "no_provider": ~found(PROVIDERS),
        }
    )
    batch = feed_rows
    lookup_db = FullTableLookup(db, feed_rows)
    if is_broadcastable(feed_rows):
        batch = repartition_small_batch(feed_rows)
        lookup_db = build_working_set(db, feed_rows)
        if provider_updates is not None:
            # An update can reference a provider outside the batch's working set.
            lookup_db = lookup_db.with_tables({PROVIDERS.name: db[PROVIDERS.name]})
    consolidate_fn = partial(consolidate, test_capability=True)
    if provider_updates is not None:
        consolidate_fn = partial(consolidate_between_updates, updates=provider_updates)
    validated = validate(_with_processing_order(batch, turn), *DETAIL_TABLES).select(
        "seq", "turn", "booking_id", "kind", "faults"
    )
    rows = look_up_provider(validated, lookup_db, provider_updates)
    outcome_columns = ("turn", "booking_id", "faults", "outcome")
    request_columns = ("kind", "trip_id", "provider_id", "services")
    prechecked = materialize(
        rows.withColumn("outcome", rejection_reason).select(
            *outcome_columns, *request_columns
        )
    )
    is_capable = F.col("capable")
    resolved = consolidate_fn(db, prechecked.where(F.isnull("outcome"))).select(
        "turn",
        "booking_id",
        "step",
        *literal_columns(faults=""),
        F.when(is_capable, ACCEPTED).otherwise("not_capable").alias("outcome"),
        *(
            F.when(is_capable, F.col(column)).alias(column)
            for column in ("provider_before", "provider_after")
        ),
    )
    return union_all(
        [resolved, prechecked.where(F.isnotnull("outcome")).select(*outcome_columns)]
    )


def reject_unrouted_rows(
    feed: Feed, feed_rows: DataFrame, has_target: Column
) -> ScreeningResult:
    """Reject rows that have no target table, so that they are quarantined too."""
    rejection_columns = {
        "target": F.lit(None).cast("string"),
        "faults": F.lit(NO_TARGET),
        "outcome": F.lit("invalid"),
    }
    return ScreeningResult(
        feed, feed_rows.where(~is_true(has_target)).withColumns(rejection_columns)
    )


def _with_processing_order(feed_rows: DataFrame, turn: Column | None) -> DataFrame:
    return feed_rows.withColumn("turn", F.col("seq") if turn is None else turn)


def _with_outcomes(
    feed_rows: DataFrame, verdicts: DataFrame, turn: Column | None
) -> DataFrame:
    # Join on the turn expression, so it is recomputed after the shuffle instead of shuffled with the raw rows.
    rows = feed_rows.join(
        verdicts.drop("booking_id"),
        (F.col("seq") if turn is None else turn) == F.col("turn"),
    )
    return complete_validation(rows, *DETAIL_TABLES)


def _screen_keyed(
    db: Database,
    feed_rows: DataFrame,
    table: Table,
    check_parents: ParentCheck,
    small: bool,
) -> DataFrame:
    """Validate rows for a table with a primary key and add their ``outcome``.

    Rejected rows are ignored during deduplication, so a later correction with the same key is accepted.
    """
    if small:
        # The lookups are broadcast, so run the only shuffle first to parallelize validation.
        # For a tiny batch, validating in one partition is faster than shuffling.
        batch = (
            feed_rows.coalesce(1)
            if has_tiny_sources(feed_rows)
            else feed_rows.repartition(dedup_partition_key(feed_rows, table.key))
        )
        lookup_db = build_working_set(db, feed_rows)
        is_skewed = False
    else:
        batch = feed_rows
        lookup_db = FullTableLookup(db, feed_rows)
        is_skewed = has_hot_keys(feed_rows, table.key)

    rows, rejection_rules = check_parents(batch, lookup_db)
    if not small and not is_skewed:
        rows = rows.repartition(dedup_partition_key(rows, table.key))
    # Validation widens the rows, so run it after the shuffles.
    rows = validate(rows, table).withColumn(
        "outcome",
        resolve_outcome({"invalid": F.col("faults") != "", **rejection_rules}),
    )
    rows = flag_first_occurrences(rows, table.key, is_accepted(), hot_keys=is_skewed)
    rows = look_up(rows, lookup_db, table, on="claim")
    is_duplicate = is_accepted() & (found(table) | ~F.col("is_first"))
    rows = rows.withColumn(
        "outcome", F.when(is_duplicate, "duplicate").otherwise(F.col("outcome"))
    )
    return rows.drop(
        "claim", "is_first", *(f"has_{parent.tag}" for parent in TABLES.values())
    )
