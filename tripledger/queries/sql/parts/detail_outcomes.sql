-- The outcome of each row of "offered", taken by its turn, against the known bookings and providers.
FROM (
    WITH located AS (
        SELECT o.*, CASE WHEN NOT valid THEN 'invalid' WHEN b.booking_id IS NULL THEN 'no_booking'
                         WHEN p.provider_id IS NULL THEN 'no_provider' END AS refusal
        FROM offered o
        LEFT JOIN known_bookings b ON b.booking_id = o.booking_id AND coalesce(b.since, o.turn) <= o.turn
        LEFT JOIN known_providers p ON p.provider_id = b.provider_id AND coalesce(p.since, o.turn) <= o.turn
    ),
    requests AS (SELECT turn, booking_id, kind, true AS tested FROM located WHERE refusal IS NULL),
    moves AS (
        {{moves}}
    )
    SELECT l.*, coalesce(refusal, if(capable, 'accepted', 'not_capable')) AS outcome,
           if(capable, provider_before, NULL) AS provider_before, if(capable, provider_after, NULL) AS provider_after
    FROM located l LEFT JOIN moves USING (turn)
)
