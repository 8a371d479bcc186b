WITH {{checked_feeds}},
{{client_updates}},
held AS (
    SELECT b.seq, booking_id, c.client_id, if(u.seq IS NULL, c.tier, u.new_tier) AS tier, u.seq AS change_seq, price
    FROM checked_bookings b JOIN trips USING (trip_id) JOIN travellers c USING (client_id)
    ASOF LEFT JOIN (FROM updates WHERE column_name = 'tier' AND counts) u ON u.client_id = c.client_id AND b.seq > u.seq
    WHERE valid
)
SELECT seq, booking_id, client_id, tier, change_seq, round(price * cashback_pct * 0.01, 2)::DECIMAL(8, 2) AS cashback
FROM held LEFT JOIN subscription_plans USING (tier)
