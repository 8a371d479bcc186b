-- Every cell of the insert feeds with the rules it breaks, and the feeds typed and marked valid.
{{column_rules}},
feed_rows AS (
    SELECT 'master_feed' AS feed, *,
           CASE entity WHEN 'plan' THEN 'subscription_plans' WHEN 'client' THEN 'travellers'
                       WHEN 'provider' THEN 'providers' WHEN 'trip' THEN 'trips' END AS table_name
    FROM master_feed
    UNION ALL BY NAME
    SELECT 'booking_feed' AS feed, *, 'bookings' AS table_name FROM booking_feed
    UNION ALL BY NAME
    SELECT 'detail_feed' AS feed, *,
           CASE kind WHEN 'A' THEN 'activity_bookings' WHEN 'H' THEN 'hotel_bookings'
                     WHEN 'T' THEN 'transport_bookings' END AS table_name
    FROM detail_feed
),
raw_cells AS (
    SELECT *, nullif(raw, '') AS text
    FROM (SELECT feed, table_name, seq, COLUMNS(* EXCLUDE (feed, table_name, seq))::VARCHAR FROM feed_rows)
    UNPIVOT INCLUDE NULLS (raw FOR source IN (COLUMNS(* EXCLUDE (feed, table_name, seq))))
),
read_cells AS (
    SELECT *,
           CASE form
               WHEN 'number' THEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
               WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               WHEN 'timestamp' THEN
                   regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?')
               ELSE true
           END AND (form NOT IN ('date', 'timestamp') OR text >= '0001' AND TRY_CAST(text[:10] AS DATE) IS NOT NULL)
               AS readable,
           TRY_CAST(regexp_extract(text, '^[+-]?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(18, 3)) AS digits,
           CASE WHEN form = 'number' AND readable THEN if(scale = 0, round(digits, 0), round(digits, 2)) END AS number
    FROM raw_cells JOIN column_rules USING (table_name, source)
),
cells AS (
    SELECT feed, table_name, seq, column_name, need, raw, text, number,
           (need = 'key' AND text IS NULL) IS TRUE AS null_key,
           (need = 'required' AND text IS NULL) IS TRUE AS missing,
           (text IS NOT NULL AND NOT readable) IS TRUE AS malformed,
           CASE form WHEN 'text' THEN length(text) > width
                     WHEN 'number' THEN readable AND (number IS NULL OR abs(number) > width) END IS TRUE AS too_wide,
           (abs(number) <= width AND (number < low OR number > high)) IS TRUE AS out_of_range,
           (NOT list_contains(allowed, text)) IS TRUE AS unlisted
    FROM read_cells
),
verdicts AS (
    SELECT feed, seq, NOT bool_or(null_key OR missing OR malformed OR too_wide OR out_of_range OR unlisted) AS valid
    FROM cells GROUP BY ALL
),
checked_master AS (
    SELECT seq, entity, client_id, provider_id, trip_id, nullif(tier, '') AS tier,
           TRY_CAST(cashback_pct AS DECIMAL(3, 0))::INTEGER AS cashback_pct,
           last_name, first_name, email, TRY_CAST(birth_date AS DATE) AS birth_date, nullif(city, '') AS city,
           TRY_CAST(wallet AS DECIMAL(5, 2)) AS wallet, TRY_CAST(subscribed_on AS DATE) AS subscribed_on,
           name, nullif(services, '') AS services, valid IS TRUE AS valid
    FROM master_feed LEFT JOIN (FROM verdicts WHERE feed = 'master_feed') USING (seq)
),
checked_bookings AS (
    SELECT seq, received_at, booking_id, TRY_CAST(booked_at AS TIMESTAMP) AS booked_at,
           TRY_CAST(price AS DECIMAL(8, 2)) AS price, trip_id, provider_id, valid
    FROM booking_feed JOIN (FROM verdicts WHERE feed = 'booking_feed') USING (seq)
),
checked_details AS (
    SELECT seq, kind, booking_id, TRY_CAST(first_date AS DATE) AS first_date,
           TRY_CAST(second_date AS DATE) AS second_date, first_address, second_address, valid IS TRUE AS valid
    FROM detail_feed LEFT JOIN (FROM verdicts WHERE feed = 'detail_feed') USING (seq)
)
