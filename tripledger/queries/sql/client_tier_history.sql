WITH {{client_updates}},
settings AS (
    SELECT client_id, NULL AS seq, NULL AS valid_from, tier FROM travellers
    UNION ALL
    SELECT client_id, seq, received_at, new_tier FROM updates SEMI JOIN travellers USING (client_id)
    WHERE column_name = 'tier' AND counts
),
changes AS (
    FROM settings QUALIFY seq IS NULL OR tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY client_id ORDER BY seq NULLS FIRST)
)
SELECT client_id, row_number() OVER w AS version, tier, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(seq) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY client_id ORDER BY seq NULLS FIRST)
