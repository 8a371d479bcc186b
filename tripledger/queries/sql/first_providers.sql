SELECT provider_id, services FROM providers ORDER BY provider_id LIMIT 3
