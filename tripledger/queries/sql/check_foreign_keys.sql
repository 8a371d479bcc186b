WITH {{checked_feeds}},
{{stored_keys}},
parents(column_name, parent) AS (VALUES
    ('tier', 'subscription_plans'), ('client_id', 'travellers'), ('provider_id', 'providers'),
    ('trip_id', 'trips'), ('booking_id', 'bookings')
)
SELECT c.table_name, seq, column_name, c.text AS missing_value
FROM cells c JOIN parents USING (column_name) ANTI JOIN stored_keys k ON k.table_name = parent AND k.text = c.text
WHERE need IS NULL AND c.text IS NOT NULL
