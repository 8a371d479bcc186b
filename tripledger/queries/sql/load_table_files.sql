WITH columns AS (
    SELECT 'subscription_plans' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM subscription_plans) ON COLUMNS(*))
    UNION ALL
    SELECT 'travellers' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM travellers) ON COLUMNS(*))
    UNION ALL
    SELECT 'providers' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM providers) ON COLUMNS(*))
    UNION ALL
    SELECT 'trips' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM trips) ON COLUMNS(*))
    UNION ALL
    SELECT 'bookings' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM bookings) ON COLUMNS(*))
    UNION ALL
    SELECT 'activity_bookings' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM activity_bookings) ON COLUMNS(*))
    UNION ALL
    SELECT 'hotel_bookings' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM hotel_bookings) ON COLUMNS(*))
    UNION ALL
    SELECT 'transport_bookings' AS table_name, *
    FROM (UNPIVOT (SELECT {{column_figures}} FROM transport_bookings) ON COLUMNS(*))
)
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, table_name, name AS column_name, value.* FROM columns
