WITH arrivals AS (SELECT *, ingest_time::DATE AS batch FROM stored),
fronts AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS front
    FROM arrivals GROUP BY batch
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, category, count(*) AS count
FROM arrivals JOIN fronts USING (batch)
WHERE (window_start + INTERVAL 3 MINUTE <= front) IS NOT TRUE
  AND window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM stored)
GROUP BY window_start, category
