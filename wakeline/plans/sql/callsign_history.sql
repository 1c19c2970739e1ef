WITH changes AS (
    SELECT icao24, last_contact, arrival_seq, trim(callsign, ' ') AS name,
        name IS DISTINCT FROM lag(name) OVER (
            PARTITION BY icao24 ORDER BY last_contact, arrival_seq
        ) AS changed
    FROM flight_events
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND name <> ''
), versions AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY icao24 ORDER BY last_contact, arrival_seq
    ) AS version_no
    FROM changes
)
SELECT icao24, version_no, name AS callsign,
    min(last_contact) AS valid_from,
    lead(min(last_contact)) OVER (PARTITION BY icao24 ORDER BY version_no) AS valid_to,
    count(*) AS events
FROM versions
GROUP BY icao24, version_no, name
