-- Each row of "requests" applied in turn to its trip, which is carried along as a list of bookings.
FROM (
    WITH RECURSIVE placed AS (
        SELECT coalesce('trip ' || trip_id, 'booking ' || booking_id) AS unit, booking_id, provider_id, services,
               greatest(b.since, p.since) AS since
        FROM known_bookings b LEFT JOIN known_providers p USING (provider_id)
        WHERE provider_id IS NOT NULL
    ),
    queue AS (
        SELECT unit, turn, booking_id, kind, tested, row_number() OVER (PARTITION BY unit ORDER BY turn) AS step
        FROM requests JOIN placed USING (booking_id)
    ),
    walk(unit, step, state, turn, booking_id, capable, provider_before, provider_after) AS (
        SELECT unit, 0::BIGINT,
               list({'id': booking_id, 'provider': provider_id, 'services': services, 'since': since} ORDER BY booking_id),
               NULL::BIGINT, NULL::BIGINT, NULL::BOOLEAN, NULL::BIGINT, NULL::BIGINT
        FROM placed SEMI JOIN queue USING (unit) GROUP BY unit
        UNION ALL
        SELECT unit, step,
               [if(b.id = booking_id,
                   {'id': b.id, 'provider': pick.provider, 'services': pick.services, 'since': b.since}, b) FOR b IN state],
               turn, booking_id, capable, own.provider, pick.provider
        FROM (
            SELECT *, NOT tested OR coalesce(contains(own.services, kind), true) AS capable,
                   coalesce(if(capable, [b FOR b IN state IF b.provider <> own.provider AND contains(b.services, kind)
                                                             AND coalesce(b.since, turn) <= turn][1], NULL), own) AS pick
            FROM (
                SELECT q.*, w.state, [b FOR b IN w.state IF b.id = q.booking_id][1] AS own
                FROM walk w JOIN queue q ON q.unit = w.unit AND q.step = w.step + 1
            )
        )
    )
    SELECT turn, booking_id, capable, provider_before, provider_after FROM walk WHERE step > 0
)
