WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT source, dense_rank() OVER (ORDER BY source) AS sender, ingest_time AS alert_time, min(headline) AS headline
    FROM stored WHERE breaking GROUP BY source, ingest_time
),
hops AS MATERIALIZED (
    SELECT a.sender, a.alert_time, b.alert_time AS next_time
    FROM arrivals a ASOF JOIN arrivals b ON a.sender = b.sender AND a.alert_time + INTERVAL 10 MINUTE <= b.alert_time
),
sent AS (
    SELECT sender, min(alert_time) AS alert_time FROM arrivals GROUP BY sender
    UNION ALL
    SELECT sender, next_time FROM sent JOIN hops USING (sender, alert_time)
)
SELECT source, alert_time, headline FROM sent JOIN arrivals USING (sender, alert_time)
