WITH hourly AS (
    SELECT word, date_trunc('hour', event_time) AS hour_start, count(*) AS n,
           min(event_time) AS earliest, max(event_time) AS latest
    FROM mentions GROUP BY ALL
)
SELECT word, sum(n)::BIGINT AS freq, min(earliest) AS first_seen, max(latest) AS last_seen,
       count(*) AS active_hours, first(hour_start ORDER BY n DESC, hour_start) AS peak_hour, max(n) AS peak_freq
FROM hourly GROUP BY word
