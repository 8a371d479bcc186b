WITH {{checked_feeds}},
{{stored_keys}},
claims AS (
    SELECT table_name, seq, text, min(seq) OVER (PARTITION BY table_name, text) AS lowest
    FROM cells JOIN verdicts USING (feed, seq) WHERE need = 'key' AND valid
)
SELECT table_name, seq, text AS key_value, 'null_key' AS reason, NULL::BIGINT AS first_seq FROM cells WHERE null_key
UNION ALL
SELECT table_name, seq, text, 'stored', NULL FROM claims SEMI JOIN stored_keys USING (table_name, text)
UNION ALL
SELECT table_name, seq, text, 'repeated', lowest FROM claims ANTI JOIN stored_keys USING (table_name, text) WHERE seq > lowest
