WITH tested AS (
    SELECT *, CASE WHEN trip_id IS NULL THEN 'invalid'
                   WHEN client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM travellers) THEN 'unknown_client'
              END AS refusal
    FROM master_feed WHERE entity = 'trip'
),
accepted AS (SELECT min(seq) AS seq FROM tested ANTI JOIN trips USING (trip_id) WHERE refusal IS NULL GROUP BY trip_id)
SELECT seq, coalesce(refusal, if(seq IN (FROM accepted), 'accepted', 'duplicate')) AS outcome, trip_id, client_id FROM tested
