WITH upserted AS MATERIALIZED (
    SELECT 0 AS insert_seq, * EXCLUDE (msg_offset, appended_at)
    FROM (FROM $merged_flights UNION ALL BY NAME FROM $accepted_messages)
    QUALIFY row_number() OVER (
        PARTITION BY icao24, time_position ORDER BY last_contact DESC, msg_offset DESC NULLS LAST
    ) = 1
)
FROM (
    -- The panels' own statements, over the upserted table.
    WITH stored_flights AS (FROM upserted)
    FROM $dashboard_refresh
    UNION ALL SELECT 'adhoc_countries', place, origin_country, flights FROM $top_countries_10
)
