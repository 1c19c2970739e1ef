SELECT epoch_us(fetched_at) // 3600000000 * 3600 AS hour_start, count(*) AS polls,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'empty') AS empty,
    count(*) FILTER (outcome = 'aborted') AS aborted,
    count(*) FILTER (outcome = 'capped') AS capped,
    sum(outcomes.states)::BIGINT AS states,
    sum(published) / nullif(sum(outcomes.states), 0) AS published_share
FROM $poll_ingest_stream AS outcomes
JOIN $poll_documents USING (poll_id)
GROUP BY ALL
