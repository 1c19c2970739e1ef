-- Each poll once, with its body as "doc" if the poll succeeded and the body is JSON.
SELECT poll_id, fetched_at, http_status,
    CASE WHEN http_status < 400 AND json_valid(body) THEN body END::JSON AS doc
FROM (SELECT DISTINCT * FROM poll_responses)
