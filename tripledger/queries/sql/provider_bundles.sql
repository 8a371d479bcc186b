WITH uses AS (SELECT DISTINCT trip_id, provider_id FROM bookings),
pairs AS (SELECT trip_id, a.provider_id AS provider_1, b.provider_id AS provider_2
          FROM uses a JOIN uses b USING (trip_id) WHERE a.provider_id < b.provider_id)
SELECT provider_1, provider_2, NULL::BIGINT AS provider_3, count(*) AS n_trips FROM pairs GROUP BY ALL HAVING n_trips >= 5
UNION ALL
SELECT provider_1, provider_2, provider_id, count(*) AS n_trips FROM pairs JOIN uses USING (trip_id)
WHERE provider_2 < provider_id GROUP BY ALL HAVING n_trips >= 5
