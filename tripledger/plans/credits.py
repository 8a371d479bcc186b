"""Deferred cashback settlement, which keeps the cost of a booking load proportional to its batch size.

Crediting a wallet rewrites the file that contains it, and a batch's clients are spread across all files.
To avoid this write amplification, a load can append the cashback owed to the *pending credits* table, in
the same commit as its bookings. *Settlement* then pays many batches with a single rewrite.

Credits are never negative and a null credit makes the wallet null, so balances do not depend on payment
order, even with the cap. Other loads may therefore credit wallets before settlement. A job that *overwrites*
a wallet must settle first, or older credits would be added to the new balance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.database import Changes, Database
from tripledger.functions.money import AMOUNT_TYPE, cap_balance, null_propagating_sum
from tripledger.operators.admission import ScreeningResult, is_accepted, screen_bookings
from tripledger.plans.loads import LoadResult, build_append_load
from tripledger.scaling.keyed import prune_to_batch_keys
from tripledger.schema import BOOKINGS, CLIENTS
from tripledger.sources.scratch import materialize

# One row per load and client: ``client_id`` and the total ``cashback`` owed, which is null if any amount is null.
PENDING_CREDITS = "pending_credits"


def ingest_bookings_unpaid(db: Database, feed_rows: DataFrame) -> LoadResult:
    """Append accepted bookings and record their cashback, at each owner's current tier, as pending credits."""
    screening = screen_bookings(db, feed_rows)
    return build_append_load(
        screening, [BOOKINGS], side_effects=append_pending_credits(screening)
    )


def append_pending_credits(screening: ScreeningResult) -> Changes:
    """Append the cashback of accepted bookings to the pending credits table."""
    return Changes().append(
        PENDING_CREDITS, _sum_cashback_by_client(screening.rows.where(is_accepted()))
    )


def settle_credits(db: Database) -> Changes:
    """Apply pending credits to client wallets and clear them. This is a no-op if none are pending."""
    if PENDING_CREDITS not in db or db[PENDING_CREDITS].isEmpty():
        return Changes()
    pending = db[PENDING_CREDITS]
    new_balance = cap_balance(F.col("wallet") + F.col("cashback"))
    clients_to_credit = _sum_cashback_by_client(pending).join(
        prune_to_batch_keys(db[CLIENTS.name], pending, ["client_id"]), "client_id"
    )
    wallets = materialize(
        clients_to_credit.select("client_id", new_balance.alias("wallet"))
    )
    return (
        Changes()
        .update(CLIENTS.name, wallets)
        .replace(PENDING_CREDITS, pending.limit(0))
    )


def after_settling(
    job: Callable[..., LoadResult],
    settle: Callable[[Database], Changes] = settle_credits,
) -> Callable[..., LoadResult]:
    """Wrap ``job`` to run after ``settle`` (credit settlement by default), combining their changes in one commit."""

    @wraps(job)
    def settle_and_run(db: Database, *args, **kwargs) -> LoadResult:
        settlement = settle(db)
        return LoadResult(settlement).then(job(db.apply(settlement), *args, **kwargs))

    return settle_and_run


def _sum_cashback_by_client(credits: DataFrame) -> DataFrame:
    return credits.groupBy("client_id").agg(
        null_propagating_sum("cashback").cast(AMOUNT_TYPE).alias("cashback")
    )
