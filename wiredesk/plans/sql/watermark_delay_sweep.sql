WITH arrivals AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ingest_time) AS slot FROM stored),
fronts AS (
    SELECT slot, max(max(event_time)) OVER earlier AS front FROM arrivals GROUP BY slot
    WINDOW earlier AS (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 20 SECOND PRECEDING)
),
delays AS (SELECT unnest([0, 1, 2, 5, 15, 60, 360, 1440]) AS delay_minutes),
judged AS (
    SELECT delay_minutes, window_start, window_start + to_minutes(1 + delay_minutes) <= front AS lost
    FROM arrivals JOIN fronts USING (slot), delays
)
SELECT delay_minutes, count(*) FILTER (lost) AS lost_rows,
       count(DISTINCT window_start) FILTER (lost) AS affected_minutes, lost_rows / count(*) AS lost_share
FROM delays LEFT JOIN judged USING (delay_minutes) GROUP BY delay_minutes
