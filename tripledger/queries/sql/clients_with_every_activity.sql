WITH activities AS (SELECT DISTINCT booking_id FROM activity_bookings),
owned AS (SELECT client_id, count(*) AS n FROM activities JOIN bookings USING (booking_id) JOIN trips USING (trip_id) GROUP BY ALL)
SELECT c.*, coalesce(n, 0) AS n_owned, (SELECT count(*) FROM activities) AS n_required,
       coalesce(n, 0) = (SELECT count(*) FROM activities) AS qualifies
FROM travellers c LEFT JOIN owned USING (client_id)
