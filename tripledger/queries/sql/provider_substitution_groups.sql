WITH RECURSIVE sellers AS (
    SELECT kind, provider_id FROM (SELECT *, unnest(['A', 'H', 'T']) AS kind FROM providers) WHERE contains(services, kind)
),
uses AS (SELECT DISTINCT kind, provider_id, trip_id FROM bookings JOIN sellers USING (provider_id)),
links AS (SELECT DISTINCT kind, a.provider_id, b.provider_id AS other FROM uses a JOIN uses b USING (kind, trip_id)),
reach(kind, provider_id, origin) AS (
    -- Only a provider without a lower neighbour can be the lowest of its group.
    SELECT kind, provider_id, provider_id FROM sellers ANTI JOIN (FROM links WHERE other < provider_id) USING (kind, provider_id)
    UNION
    SELECT kind, other, origin FROM reach JOIN links USING (kind, provider_id) WHERE origin < other
)
SELECT kind, provider_id, min(origin) AS group_id, count(*) OVER (PARTITION BY kind, min(origin)) AS group_size
FROM reach GROUP BY kind, provider_id
