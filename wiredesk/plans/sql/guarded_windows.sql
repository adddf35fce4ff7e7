WITH closers AS (
    SELECT window_start - INTERVAL 3 MINUTE AS last_closed,
           min(min(ingest_time)) OVER (ORDER BY window_start DESC) AS closed_at
    FROM stored WHERE event_time <= ingest_time GROUP BY window_start
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, category, count(*) AS count
FROM stored ASOF JOIN closers ON window_start <= last_closed
WHERE ingest_time <= closed_at
GROUP BY window_start, category
