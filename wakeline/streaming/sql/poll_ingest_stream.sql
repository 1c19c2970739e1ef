WITH polls AS (
    SELECT *, coalesce(json_array_length(doc, 'states'), 0)::BIGINT AS states
    FROM $poll_documents
    LEFT JOIN (SELECT poll_id, count(*) AS messages FROM $poll_ingest_job GROUP BY poll_id)
        USING (poll_id)
)
SELECT poll_id,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
            OR json_type(doc, 'states') NOT IN ('ARRAY', 'NULL') THEN 'unreadable'
        WHEN states = 0 THEN 'empty'
        WHEN coalesce(messages, 0) < least(states, 200) THEN 'aborted'
        WHEN states > 200 THEN 'capped'
        ELSE 'complete'
    END AS outcome,
    states,
    coalesce(messages, 0) AS published
FROM polls
