WITH grains(grain, span) AS (VALUES ('15m', INTERVAL 15 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY))
SELECT grain, time_bucket(span, window_start) AS period_start, category, sum(minutes.count)::BIGINT AS count,
       count(*) AS active_minutes, max(minutes.count) AS peak_count,
       first(window_start ORDER BY minutes.count DESC, window_start) AS peak_minute
FROM minutes, grains GROUP BY 1, 2, 3
