WITH hourly AS (SELECT date_trunc('hour', event_time) AS hour_start, word, count(*) AS freq FROM mentions GROUP BY ALL),
compared AS (
    SELECT *, coalesce(sum(freq) OVER day_before, 0)::BIGINT AS prior_freq FROM hourly
    WINDOW day_before AS (
        PARTITION BY word ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT *, 24 * freq / (prior_freq + 1) AS ratio FROM compared
WHERE freq >= 5 AND ratio >= 5 AND hour_start >= (SELECT min(ingest_time) FROM stored) + INTERVAL 24 HOUR
