WITH RECURSIVE uses AS (SELECT DISTINCT icao24, name FROM $named_events),
connected (icao24, other) AS (
    SELECT icao24, icao24 FROM uses
    UNION
    SELECT partner.icao24, other
    FROM connected
    JOIN uses AS own USING (icao24)
    JOIN uses AS partner USING (name)
)
SELECT icao24, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM connected
GROUP BY icao24
