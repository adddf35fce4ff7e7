WITH hourly AS (SELECT date_trunc('hour', event_time) AS hour_start, word, count(*) AS freq FROM mentions GROUP BY ALL)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY freq DESC, word))::INT AS rank, word, freq
FROM hourly WHERE hour_start + INTERVAL 62 MINUTE <= (SELECT max(event_time) FROM stored) QUALIFY rank <= 15
