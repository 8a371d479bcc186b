WITH load_mode AS (SELECT true AS in_order),
{{loaded_feeds}},
balances AS (
    SELECT seq, if(count(cashback) OVER w = count(*) OVER w, opening_wallet + sum(cashback) OVER w, NULL) AS total
    FROM credits WINDOW w AS (PARTITION BY client_id ORDER BY seq)
)
SELECT 'master_feed' AS feed, seq, seq IN (SELECT seq FROM new_masters) AS accepted,
       NULL::DECIMAL(5, 2) AS wallet, NULL::BIGINT AS provider_id
FROM master_feed
UNION ALL
SELECT 'booking_feed', seq, outcome = 'accepted', if(total > 999.99, 999.99, total)::DECIMAL(5, 2), NULL
FROM booking_outcomes LEFT JOIN balances USING (seq)
UNION ALL
SELECT 'detail_feed', seq, outcome = 'accepted', NULL, provider_after FROM detail_outcomes
