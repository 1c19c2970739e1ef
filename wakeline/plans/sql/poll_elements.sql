-- Each element of each poll's states, with the event fields that are of the right type.
WITH elements AS (
    SELECT poll_id, fetched_at,
        CASE WHEN json_type(doc, 'time') LIKE '%BIGINT' THEN (doc -> 'time')::BIGINT END
            AS snapshot_time,
        (generate_subscripts(doc -> '$.states[*]', 1) - 1)::INT AS state_no,
        unnest(doc -> '$.states[*]') AS state
    FROM $poll_documents
), typed AS (
    SELECT *, state -> '$[*]' AS items,
        [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN items] AS texts,
        [CASE WHEN json_type(v) LIKE '%BIGINT' THEN v::BIGINT END FOR v IN items] AS integers,
        [CASE WHEN json_type(v) = 'BOOLEAN' THEN v::BOOLEAN END FOR v IN items] AS flags,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END
            FOR v IN items] AS numbers
    FROM elements
)
SELECT poll_id, state_no, snapshot_time,
    texts[1] AS icao24, texts[2] AS callsign, texts[3] AS origin_country,
    integers[4] AS time_position, integers[5] AS last_contact,
    numbers[6] AS longitude, numbers[7] AS latitude, numbers[8] AS baro_altitude,
    flags[9] AS on_ground,
    numbers[10] AS velocity, numbers[11] AS true_track, numbers[12] AS vertical_rate,
    texts[15] AS squawk, fetched_at, coalesce(len(items), 0) >= 12 AS is_state,
    list_count(texts[1:3]) + list_count(integers[4:5]) + list_count(numbers[6:8])
        + list_count(flags[9:9]) + list_count(numbers[10:12])
        = len([v FOR v IN items[1:12] IF json_type(v) <> 'NULL']) AS is_well_typed
FROM typed
