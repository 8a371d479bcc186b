WITH {{stored_details}},
stops AS (
    SELECT trip_id, booking_id, kind, least(one_date, other_date) AS starts_on, greatest(one_date, other_date) AS ends_on,
           address, name AS provider_name, last_name || ' ' || first_name AS client_name
    FROM details JOIN bookings USING (booking_id) JOIN trips USING (trip_id)
    LEFT JOIN travellers USING (client_id) LEFT JOIN providers USING (provider_id)
)
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY starts_on, ends_on, booking_id, kind, address) AS position,
       * EXCLUDE (trip_id)
FROM stops
