WITH {{checked_feeds}},
winners AS (
    SELECT DISTINCT ON (client_id) client_id, last_name, first_name, email, birth_date, city, wallet, tier, subscribed_on
    FROM checked_master
    WHERE entity = 'client' AND valid AND (tier IS NULL OR tier IN (SELECT tier FROM subscription_plans))
    ORDER BY seq DESC
)
SELECT *, 'kept' AS action FROM travellers ANTI JOIN winners USING (client_id)
UNION ALL
SELECT *, if(client_id IN (SELECT client_id FROM travellers), 'updated', 'inserted') FROM winners
