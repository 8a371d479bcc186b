-- The parents once the master feed is loaded. If load_mode.in_order, a row is seen only from its seq on.
stamped AS (SELECT *, if((SELECT in_order FROM load_mode), seq, NULL) AS since FROM checked_master WHERE valid),
new_plans AS (
    SELECT DISTINCT ON (tier) * FROM stamped ANTI JOIN subscription_plans USING (tier) WHERE entity = 'plan' ORDER BY seq
),
known_plans AS (FROM subscription_plans UNION ALL BY NAME SELECT tier, cashback_pct, since FROM new_plans),
new_clients AS (
    SELECT DISTINCT ON (client_id) * FROM stamped s ANTI JOIN travellers USING (client_id)
    WHERE entity = 'client'
      AND (tier IS NULL OR EXISTS (FROM known_plans p WHERE p.tier = s.tier AND (p.since > s.seq) IS NOT TRUE))
    ORDER BY seq
),
known_clients AS (FROM travellers UNION ALL BY NAME SELECT client_id, wallet, tier, since FROM new_clients),
new_providers AS (
    SELECT DISTINCT ON (provider_id) * FROM stamped ANTI JOIN providers USING (provider_id)
    WHERE entity = 'provider' ORDER BY seq
),
known_providers AS (FROM providers UNION ALL BY NAME SELECT provider_id, services, since FROM new_providers),
new_trips AS (
    SELECT DISTINCT ON (trip_id) * FROM stamped s ANTI JOIN trips USING (trip_id)
    WHERE entity = 'trip'
      AND (client_id IS NULL
           OR EXISTS (FROM known_clients c WHERE c.client_id = s.client_id AND (c.since > s.seq) IS NOT TRUE))
    ORDER BY seq
),
known_trips AS (FROM trips UNION ALL BY NAME SELECT trip_id, client_id, since FROM new_trips),
new_masters AS (FROM new_plans UNION ALL FROM new_clients UNION ALL FROM new_providers UNION ALL FROM new_trips),
known_bookings AS (SELECT *, NULL::BIGINT AS since FROM bookings)
