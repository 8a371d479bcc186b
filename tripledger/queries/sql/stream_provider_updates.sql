WITH updates AS (
    SELECT DISTINCT seq, booking_id, provider_id,
           provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers) AS refused
    FROM update_feed WHERE column_name = 'provider_id'
), verdicts AS (
    SELECT booking_id, max(seq) FILTER (NOT refused) AS winning_seq, count(*) FILTER (refused) AS n_refused
    FROM updates GROUP BY booking_id
)
SELECT b.booking_id, b.provider_id AS old_provider_id, if(seq IS NULL, b.provider_id, u.provider_id) AS provider_id,
       winning_seq, coalesce(n_refused, 0) AS n_refused
FROM bookings b LEFT JOIN verdicts v ON v.booking_id = b.booking_id LEFT JOIN updates u ON seq = winning_seq
