WITH owned AS (
    SELECT client_id, date_trunc('month', booked_at)::DATE AS month, price
    FROM bookings JOIN trips USING (trip_id) JOIN travellers USING (client_id)
),
earlier AS (
    SELECT *, sum(price) OVER (PARTITION BY client_id, year(month) ORDER BY month
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS spent
    FROM owned
),
months AS (
    SELECT client_id, month, tier, coalesce(sum(price), 0)::DECIMAL(18, 2) AS spend,
           if(count(price) = count(*), sum(round(price * cashback_pct * 0.01, 2)), NULL)::DECIMAL(18, 2) AS cashback
    FROM (SELECT *, CASE WHEN spent > 10000 THEN 'ELITE' WHEN spent > 5000 THEN 'PLUS' ELSE 'BASIC' END AS tier FROM earlier)
    LEFT JOIN subscription_plans USING (tier) GROUP BY client_id, month, tier
)
SELECT *, if(count(cashback) OVER w = count(*) OVER w, least(sum(cashback) OVER w, 999.99), NULL)::DECIMAL(5, 2) AS wallet
FROM months WINDOW w AS (PARTITION BY client_id ORDER BY month)
