WITH {{checked_feeds}},
tested AS (
    SELECT *, CASE WHEN NOT valid THEN 'invalid'
                   WHEN tier IS NOT NULL AND tier NOT IN (SELECT tier FROM subscription_plans) THEN 'unknown_tier' END AS refusal
    FROM checked_master WHERE entity = 'client'
),
accepted AS (SELECT DISTINCT ON (client_id) * FROM tested ANTI JOIN travellers USING (client_id) WHERE refusal IS NULL ORDER BY seq)
SELECT t.seq, coalesce(t.refusal, if(a.seq IS NULL, 'duplicate', 'accepted')) AS outcome, t.client_id,
       a.last_name, a.first_name, a.email, a.birth_date, a.city, a.wallet, a.tier, a.subscribed_on
FROM tested t LEFT JOIN accepted a ON a.seq = t.seq
