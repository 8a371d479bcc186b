-- The whole detail feed offered to the stored tables.
{{checked_feeds}},
{{stored_parents}},
detail_outcomes AS (
    WITH offered AS (SELECT *, seq AS turn FROM checked_details)
    {{detail_outcomes}}
),
{{last_providers}}
