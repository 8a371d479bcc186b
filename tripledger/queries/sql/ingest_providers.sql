WITH {{checked_feeds}},
tested AS (FROM checked_master WHERE entity = 'provider'),
accepted AS (SELECT DISTINCT ON (provider_id) * FROM tested ANTI JOIN providers USING (provider_id) WHERE valid ORDER BY seq)
SELECT t.seq, CASE WHEN NOT t.valid THEN 'invalid' WHEN a.seq IS NULL THEN 'duplicate' ELSE 'accepted' END AS outcome,
       t.provider_id, a.name, a.services
FROM tested t LEFT JOIN accepted a ON a.seq = t.seq
