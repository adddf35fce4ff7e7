WITH sightings AS (SELECT story, source, event_time, bool_or(breaking) AS breaking FROM storied GROUP BY ALL),
reports AS (
    SELECT * FROM sightings
    WHERE breaking AND event_time + INTERVAL 32 MINUTE <= (SELECT max(event_time) FROM stored)
)
SELECT r.story, r.source, r.event_time, count(DISTINCT s.source) AS pickups
FROM reports r LEFT JOIN sightings s
    ON s.story = r.story AND s.source <> r.source
    AND s.event_time > r.event_time AND s.event_time <= r.event_time + INTERVAL 30 MINUTE
GROUP BY ALL
