WITH arrivals AS (SELECT *, ingest_time::DATE AS run FROM stored),
fronts AS (
    SELECT run, max(max(event_time)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM arrivals GROUP BY run
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, category, count(*) AS count
FROM arrivals JOIN fronts USING (run)
WHERE (window_start + INTERVAL 3 MINUTE <= front) IS NOT TRUE
  AND window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM stored)
GROUP BY window_start, category
