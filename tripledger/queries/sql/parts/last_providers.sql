-- The provider that each booking has after its last accepted detail row.
last_providers AS (
    SELECT booking_id, arg_max(provider_after, turn) AS last_provider_id
    FROM detail_outcomes WHERE outcome = 'accepted' GROUP BY booking_id
)
