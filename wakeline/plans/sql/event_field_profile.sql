WITH cells AS (
    FROM (SELECT columns(* EXCLUDE (arrival_seq, arrived_at))::VARCHAR FROM flight_events)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (*))
), fields AS (
    SELECT column_name AS field_name, column_type IN ('BIGINT', 'DOUBLE') AS is_number
    FROM (DESCRIBE SELECT * EXCLUDE (arrival_seq, arrived_at) FROM flight_events)
), valued AS (
    SELECT fields.field_name, cells.field_name AS found, text,
        CASE WHEN is_number THEN text::DOUBLE + 0.0 END AS number
    FROM fields
    LEFT JOIN cells USING (field_name)
)
SELECT field_name,
    count(found) - count(text) AS null_rows,
    count(text) AS filled_rows,
    count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
    count(DISTINCT number) + count(DISTINCT text) FILTER (number IS NULL) AS distinct_values,
    min(number) AS min_value,
    max(number) AS max_value
FROM valued
GROUP BY field_name
