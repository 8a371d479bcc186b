-- Tiers do not change between the batches, so they amount to one load ordered by batch and then by seq.
WITH {{checked_feeds}},
{{stored_parents}},
offered AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY batch, seq) AS seq)
    FROM (SELECT *, 1 + (received_at >= '2023-11-01')::INTEGER + (received_at >= '2023-12-01')::INTEGER AS batch
          FROM checked_bookings)
),
outcomes AS (
    SELECT o.*, batch FROM (
        {{booking_outcomes}}
    ) o JOIN offered USING (seq)
),
wallets AS (
    SELECT c.batch, if(count(cashback) = count(seq), wallet + coalesce(sum(cashback), 0), NULL) AS total
    FROM (SELECT *, unnest([1, 2, 3]) AS batch FROM travellers) c
    LEFT JOIN outcomes o ON o.client_id = c.client_id AND o.batch <= c.batch
    GROUP BY c.batch, c.client_id, wallet
)
SELECT n AS batch,
       (SELECT count(*) FROM outcomes WHERE batch = n AND outcome = 'accepted') AS n_accepted,
       (SELECT count(*) FROM outcomes WHERE batch = n AND outcome <> 'accepted') AS n_rejected,
       (SELECT count(*) FROM bookings) + (SELECT count(*) FROM outcomes WHERE batch <= n AND outcome = 'accepted') AS n_bookings,
       (SELECT coalesce(sum(if(total > 999.99, 999.99, total)), 0) FROM wallets WHERE batch = n)::DECIMAL(18, 2) AS wallet_total,
       (SELECT count(*) FROM wallets WHERE batch = n AND total >= 999.99) AS n_full,
       (SELECT count(*) FROM wallets WHERE batch = n AND total IS NULL) AS n_null
FROM (VALUES (1), (2), (3)) batches(n)
