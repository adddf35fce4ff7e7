SELECT window_start, category, count(*) AS count,
       min(ingest_time)::DATE AS first_load, max(ingest_time)::DATE AS last_load
FROM stored GROUP BY window_start, category
