WITH load_mode AS (SELECT false AS in_order),
{{checked_feeds}},
{{loaded_parents}}
SELECT seq, table_name,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN entity = 'client' AND tier IS NOT NULL AND tier NOT IN (SELECT tier FROM known_plans)
                THEN 'unknown_tier'
            WHEN entity = 'trip' AND client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM known_clients)
                THEN 'unknown_client'
            WHEN seq IN (SELECT seq FROM new_masters) THEN 'accepted'
            ELSE 'duplicate'
       END AS outcome
FROM checked_master JOIN (SELECT seq, table_name FROM feed_rows WHERE feed = 'master_feed') USING (seq)
