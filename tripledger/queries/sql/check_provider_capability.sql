WITH {{stored_details}}
SELECT kind, d.booking_id,
       CASE WHEN b.booking_id IS NULL THEN 'no_booking' WHEN p.provider_id IS NULL THEN 'no_provider'
            WHEN NOT contains(services, kind) THEN 'not_capable' END AS reason,
       b.provider_id, services, count(*) AS n_rows
FROM details d LEFT JOIN bookings b ON b.booking_id = d.booking_id LEFT JOIN providers p ON p.provider_id = b.provider_id
WHERE reason IS NOT NULL GROUP BY ALL
