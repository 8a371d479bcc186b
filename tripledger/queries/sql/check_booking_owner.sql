SELECT seq, booking_id, f.trip_id, t.client_id,
       CASE WHEN t.trip_id IS NULL THEN 'no_trip' WHEN c.client_id IS NULL THEN 'no_client' ELSE 'no_plan' END AS reason
FROM booking_feed f
LEFT JOIN trips t ON t.trip_id = f.trip_id
LEFT JOIN travellers c ON c.client_id = t.client_id
LEFT JOIN subscription_plans p ON p.tier = c.tier
WHERE p.tier IS NULL
