WITH span AS (SELECT date_trunc('minute', min(ingest_time)) AS earliest, max(ingest_time) AS latest FROM stored),
axis AS (SELECT unnest(generate_series(earliest, latest, INTERVAL 1 MINUTE)) AS window_start FROM span),
grid AS (SELECT * FROM axis, (SELECT DISTINCT category FROM stored WHERE category IS NOT NULL)),
felt AS (
    SELECT window_start + to_minutes(age) AS window_start, category, count AS n, age FROM minutes, range(15) t(age)
)
SELECT window_start, category, coalesce(sum(n) FILTER (age = 0), 0)::BIGINT AS count,
       coalesce(sum(n), 0) / 15 AS average_15
FROM grid LEFT JOIN felt USING (window_start, category) GROUP BY window_start, category
