WITH {{column_rules}},
{{stored_keys}},
foreign_keys(table_name, column_name, parent) AS (VALUES
    ('travellers', 'tier', 'subscription_plans'),
    ('trips', 'client_id', 'travellers'),
    ('bookings', 'trip_id', 'trips'),
    ('bookings', 'provider_id', 'providers'),
    ('activity_bookings', 'booking_id', 'bookings'),
    ('hotel_bookings', 'booking_id', 'bookings'),
    ('transport_bookings', 'booking_id', 'bookings')
),
stored_rows AS (
    SELECT 'subscription_plans' AS table_name, * FROM subscription_plans
    UNION ALL BY NAME SELECT 'travellers' AS table_name, * FROM travellers
    UNION ALL BY NAME SELECT 'providers' AS table_name, * FROM providers
    UNION ALL BY NAME SELECT 'trips' AS table_name, * FROM trips
    UNION ALL BY NAME SELECT 'bookings' AS table_name, * FROM bookings
    UNION ALL BY NAME SELECT 'activity_bookings' AS table_name, * FROM activity_bookings
    UNION ALL BY NAME SELECT 'hotel_bookings' AS table_name, * FROM hotel_bookings
    UNION ALL BY NAME SELECT 'transport_bookings' AS table_name, * FROM transport_bookings
),
stored_values AS (
    SELECT table_name, column_name, text, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_rows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
),
rules AS (
    SELECT *, unnest([if(need = 'key', 'null_key', NULL), if(need = 'key', 'unique', NULL),
                      if(need = 'required', 'required', NULL), if(form = 'text' OR scale = 0, 'width', NULL),
                      if(low IS NULL, NULL, 'range'), if(allowed IS NULL, NULL, 'list'),
                      if(parent IS NULL, NULL, 'foreign_key')]) AS rule
    FROM column_rules LEFT JOIN foreign_keys USING (table_name, column_name)
),
judged AS (
    SELECT r.table_name, r.column_name, rule, TRY_CAST(v.text AS DECIMAL(18, 2)) AS number,
           CASE rule
               WHEN 'unique' THEN if(v.text IS NULL, 0, n - 1)
               WHEN 'width' THEN if(if(form = 'text', length(v.text), abs(number)) > width, n, 0)
               WHEN 'range' THEN if(number < low OR number > high, n, 0)
               WHEN 'list' THEN if(NOT list_contains(allowed, v.text), n, 0)
               WHEN 'foreign_key' THEN if(v.text IS NOT NULL AND k.text IS NULL, n, 0)
               ELSE if(v.text IS NULL, n, 0)
           END AS n_broken
    FROM rules r LEFT JOIN stored_values v USING (table_name, column_name)
    LEFT JOIN (SELECT DISTINCT * FROM stored_keys) k ON k.table_name = parent AND k.text = v.text
    WHERE rule IS NOT NULL
)
SELECT table_name, column_name, rule, coalesce(sum(n_broken), 0)::BIGINT AS n_violations FROM judged GROUP BY ALL
