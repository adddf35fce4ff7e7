WITH arrivals AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ingest_time) AS slot FROM stored),
fronts AS (
    SELECT slot, max(max(event_time)) OVER earlier AS front,
           max(max(least(event_time, ingest_time))) OVER earlier AS fair_front
    FROM arrivals GROUP BY slot
    WINDOW earlier AS (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 20 SECOND PRECEDING)
),
blamed AS (
    SELECT f.slot, front, fair_front, max(a.source) AS culprit
    FROM fronts f JOIN arrivals a ON a.event_time = front AND a.slot <= f.slot - INTERVAL 20 SECOND
    GROUP BY ALL
)
SELECT culprit AS source, count(*) AS lost_rows, count(DISTINCT window_start) AS affected_minutes,
       max(epoch_us(front) - epoch_us(fair_front)) / 1e6 AS max_lead_seconds
FROM arrivals JOIN blamed USING (slot)
WHERE fair_front < window_start + INTERVAL 3 MINUTE AND window_start + INTERVAL 3 MINUTE <= front
GROUP BY culprit
