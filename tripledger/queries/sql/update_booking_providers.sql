WITH winners AS (
    SELECT DISTINCT ON (booking_id) * FROM update_feed
    WHERE column_name = 'provider_id' AND (provider_id IS NULL OR provider_id IN (SELECT provider_id FROM providers))
    ORDER BY seq DESC
)
SELECT booking_id, b.provider_id AS old_provider_id, if(seq IS NULL, b.provider_id, w.provider_id) AS provider_id,
       seq AS winning_seq
FROM bookings b LEFT JOIN winners w USING (booking_id)
