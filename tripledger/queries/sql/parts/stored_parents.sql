-- The stored tables as parents that every feed row can see.
known_plans AS (SELECT *, NULL::BIGINT AS since FROM subscription_plans),
known_clients AS (SELECT *, NULL::BIGINT AS since FROM travellers),
known_providers AS (SELECT *, NULL::BIGINT AS since FROM providers),
known_trips AS (SELECT *, NULL::BIGINT AS since FROM trips),
known_bookings AS (SELECT *, NULL::BIGINT AS since FROM bookings)
