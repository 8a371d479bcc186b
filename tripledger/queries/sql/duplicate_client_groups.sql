WITH RECURSIVE marks AS (
    SELECT client_id, [translate(regexp_replace(email, '^ +| +$', '', 'g'),
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')] AS mark
    FROM travellers
    UNION ALL
    SELECT client_id, [last_name, first_name, birth_date::VARCHAR] FROM travellers WHERE birth_date IS NOT NULL
),
links AS (SELECT DISTINCT a.client_id AS one, b.client_id AS other FROM marks a JOIN marks b USING (mark)),
reach(client_id, other) AS (
    FROM links UNION SELECT client_id, links.other FROM reach JOIN links ON links.one = reach.other
),
members AS (SELECT client_id, min(other) AS group_id FROM reach GROUP BY ALL),
spends AS (SELECT client_id, sum(price) AS spend FROM bookings JOIN trips USING (trip_id) WHERE booked_at >= '2023-01-01' GROUP BY ALL)
SELECT client_id, group_id, count(*) OVER w AS group_size, coalesce(sum(spend) OVER w, 0)::DECIMAL(18, 2) AS group_spend
FROM members LEFT JOIN spends USING (client_id) WINDOW w AS (PARTITION BY group_id)
