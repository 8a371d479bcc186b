WITH {{loaded_details}},
sides AS (
    SELECT provider_id, trip_id, price, true AS earlier FROM bookings
    UNION ALL
    SELECT coalesce(last_provider_id, provider_id), trip_id, price, false FROM bookings LEFT JOIN last_providers USING (booking_id)
)
SELECT provider_id, count(*) FILTER (earlier) AS bookings_before, count(*) FILTER (NOT earlier) AS bookings_after,
       count(DISTINCT trip_id) FILTER (earlier) AS trips_before, count(DISTINCT trip_id) FILTER (NOT earlier) AS trips_after,
       coalesce(sum(price) FILTER (earlier), 0)::DECIMAL(18, 2) AS revenue_before,
       coalesce(sum(price) FILTER (NOT earlier), 0)::DECIMAL(18, 2) AS revenue_after
FROM sides GROUP BY provider_id
