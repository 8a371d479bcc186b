-- The cashback of every stored booking that has an owner with a plan.
credits AS (
    SELECT booking_id, client_id, cashback_pct, wallet AS opening_wallet,
           round(price * cashback_pct * 0.01, 2)::DECIMAL(8, 2) AS cashback
    FROM bookings JOIN trips USING (trip_id) JOIN travellers USING (client_id) JOIN subscription_plans USING (tier)
)
