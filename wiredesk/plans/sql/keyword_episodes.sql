WITH moments AS (SELECT word, event_time, count(*) AS n FROM holdings GROUP BY ALL),
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY word ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM moments
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY word ORDER BY event_time) AS episode FROM gaps)
SELECT word, min(event_time) AS first_seen, max(event_time) AS last_seen, sum(n)::BIGINT AS mentions
FROM numbered GROUP BY word, episode
HAVING last_seen + INTERVAL 32 MINUTE <= (SELECT max(event_time) FROM stored)
