-- Each message with its text as "doc" if that is a JSON object. DuckDB would tolerate NaN.
SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
        AND NOT regexp_matches(text, ':\s*(NaN|-?Infinity)\s*[,}]') THEN text END::JSON AS doc
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
