"""Classification of bookings without detail rows as activity, hotel or transport.

Uses a Bayes classifier fitted with two aggregations. The prior is the frequency of each kind for the
booking's provider, smoothed towards that of providers with the same services. The likelihood models
log price as normally distributed, with a mean that depends on kind, party size and provider.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripledger.database import Database
from tripledger.frames import literal_columns
from tripledger.functions.logic import select_by_name
from tripledger.functions.services import ALL_KINDS_MASK, KIND_BITS, kind_letters
from tripledger.functions.times import booked_before
from tripledger.models.features import get_enriched_bookings
from tripledger.scaling.joins import join_lookup
from tripledger.schema import KINDS
from tripledger.sources.scratch import materialize

# Weight, in bookings, of the prior taken from providers with the same services.
_PRIOR_WEIGHT = 10
# Pseudo-count for a kind that the provider does not sell, relative to 1 for a kind that it does.
_UNSOLD_WEIGHT = 0.1
_MIN_VARIANCE = 0.01
_SERVICE_MASKS = range(ALL_KINDS_MASK + 1)


def infer_booking_kind(db: Database, test_from: date) -> DataFrame:
    """Return ``predicted_kind`` for bookings without details and for held-out bookings from ``test_from`` onward.

    Bookings with detail rows of more than one kind are excluded.
    """
    kinds = F.col("kinds")
    input_columns = {
        "actual_kind": F.when(kinds > 0, kind_letters(kinds)),
        "log_price": F.ln("price"),
        # A child counts as half an adult, and a missing adult count defaults to two.
        "party": F.zeroifnull(
            F.ln(F.coalesce("adults", F.lit(2)) + F.zeroifnull("children") / 2)
        ),
    }
    bookings = (
        get_enriched_bookings(db)
        .where(F.bit_count(kinds) <= 1)
        .withColumns(input_columns)
    )
    is_training = (kinds > 0) & booked_before(test_from)

    kind_stats = _compute_kind_stats(bookings.where(is_training))
    residuals = {kind: _price_residual(kind_stats.get(kind)) for kind in KINDS}
    provider_stats = _compute_provider_stats(bookings.where(is_training), residuals)
    variance = F.greatest(
        F.coalesce(F.avg("own_variance"), F.lit(1)), F.lit(_MIN_VARIANCE)
    )

    def score_kind(kind: str) -> Column:
        prior = F.zeroifnull(f"n_{kind}") + _PRIOR_WEIGHT * _kind_share_given_services(
            kind, kind_stats
        )
        neg_log_likelihood = (residuals[kind] - F.zeroifnull("level")) ** 2 / (
            2 * F.col("variance")
        )
        return F.struct(
            (F.ln(prior) - F.zeroifnull(neg_log_likelihood)).alias("score"),
            *literal_columns(kind=kind),
        )

    return (
        join_lookup(
            bookings.where(~is_training),
            provider_stats,
            "provider_id",
            spread_by="booking_id",
            how="left",
        )
        .withColumn("variance", provider_stats.agg(variance).scalar())
        .select(
            "booking_id",
            "actual_kind",
            F.greatest(*map(score_kind, KINDS))["kind"].alias("predicted_kind"),
        )
    )


def _compute_kind_stats(train_df: DataFrame) -> dict[str, Row]:
    """For each observed kind, count bookings per services mask and regress log price on log party size."""
    stats_df = train_df.groupBy("kinds").agg(
        kind_letters(F.col("kinds")).alias("kind"),
        F.array(*(F.count_if(F.col("sells") == mask) for mask in _SERVICE_MASKS)).alias(
            "by_services"
        ),
        F.avg("log_price").alias("mean_price"),
        F.avg("party").alias("mean_party"),
        F.zeroifnull(F.regr_slope("log_price", "party")).alias("slope"),
    )
    return {row.kind: row for row in stats_df.collect()}


def _price_residual(stats: Row | None) -> Column:
    """Return a booking's log price minus the kind's fitted log price for its party size."""
    if stats is None or stats.mean_price is None:
        return F.col("log_price")
    return (
        F.col("log_price")
        - stats.mean_price
        - stats.slope * (F.col("party") - stats.mean_party)
    )


def _kind_share_given_services(kind: str, kind_stats: dict[str, Row]) -> Column:
    """Return the smoothed share of ``kind`` among bookings with the same provider services mask (``sells``)."""
    shares = []
    for services_mask in _SERVICE_MASKS:
        counts = {k: row.by_services[services_mask] for k, row in kind_stats.items()}
        smoothed_counts = {
            k: counts.get(k, 0) + (1 if services_mask & bit else _UNSOLD_WEIGHT)
            for k, bit in KIND_BITS.items()
        }
        shares.append(smoothed_counts[kind] / sum(smoothed_counts.values()))
    return F.lit(shares)[F.col("sells")]


def _compute_provider_stats(
    train_df: DataFrame, residuals: dict[str, Column]
) -> DataFrame:
    """Compute each provider's booking counts by kind, price effect (``level``) and residual variance."""
    return materialize(
        train_df.withColumn("residual", select_by_name(F.col("actual_kind"), residuals))
        .groupBy("provider_id")
        .agg(
            *(
                F.count_if(F.col("kinds") == bit).alias(f"n_{kind}")
                for kind, bit in KIND_BITS.items()
            ),
            (F.sum("residual") / (F.count("residual") + 1)).alias("level"),
            F.var_samp("residual").alias("own_variance"),
        )
    )
