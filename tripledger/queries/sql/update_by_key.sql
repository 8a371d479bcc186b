WITH {{client_updates}},
new_providers AS (
    SELECT DISTINCT ON (booking_id) booking_id, provider_id FROM update_feed
    WHERE column_name = 'provider_id' AND (provider_id IS NULL OR provider_id IN (SELECT provider_id FROM providers))
    ORDER BY seq DESC
),
compared(table_name, row_id, column_name, old_value, new_value) AS (
    SELECT 'travellers', client_id, 'wallet', t.wallet::VARCHAR, u.wallet::VARCHAR
    FROM travellers t JOIN updated_clients u USING (client_id)
    UNION ALL
    SELECT 'travellers', client_id, 'tier', t.tier, u.tier
    FROM travellers t JOIN updated_clients u USING (client_id)
    UNION ALL
    SELECT 'bookings', booking_id, 'provider_id', b.provider_id::VARCHAR, n.provider_id::VARCHAR
    FROM bookings b JOIN new_providers n USING (booking_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
