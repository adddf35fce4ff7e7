WITH arrivals AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ingest_time) AS slot FROM stored),
marks AS (
    SELECT slot, max(max(event_time)) OVER earlier - INTERVAL 2 MINUTE AS watermark FROM arrivals GROUP BY slot
    WINDOW earlier AS (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 20 SECOND PRECEDING)
)
SELECT id, source, category, event_time, ingest_time, watermark
FROM arrivals JOIN marks USING (slot) WHERE window_start + INTERVAL 1 MINUTE <= watermark
