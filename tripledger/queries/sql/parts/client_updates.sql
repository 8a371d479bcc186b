-- Wallet and tier updates with their verdict, and the winning one per client and column.
updates AS (
    SELECT DISTINCT seq, received_at, client_id, column_name, nullif(tier, '') AS new_tier,
           TRY_CAST(wallet AS DECIMAL(5, 2)) AS new_wallet,
           CASE column_name
               WHEN 'wallet' THEN coalesce(wallet, '') = ''
                   OR regexp_full_match(wallet, '[+-]?[0-9]+(\.[0-9]+)?') AND new_wallet BETWEEN 0 AND 999.99
               ELSE new_tier IS NULL OR new_tier IN (SELECT tier FROM subscription_plans)
           END IS TRUE AS counts
    FROM update_feed WHERE column_name IN ('wallet', 'tier')
),
winners AS (SELECT DISTINCT ON (client_id, column_name) * FROM updates WHERE counts ORDER BY seq DESC),
updated_clients AS (
    SELECT c.client_id, if(w.seq IS NULL, c.wallet, w.new_wallet) AS wallet, if(t.seq IS NULL, c.tier, t.new_tier) AS tier,
           w.seq AS wallet_seq, t.seq AS tier_seq
    FROM travellers c
    LEFT JOIN winners w ON w.client_id = c.client_id AND w.column_name = 'wallet'
    LEFT JOIN winners t ON t.client_id = c.client_id AND t.column_name = 'tier'
)
