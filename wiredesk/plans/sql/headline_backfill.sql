SELECT event_time::DATE AS event_date, count(*) AS record_count, count(DISTINCT source) AS source_count,
       count(DISTINCT (window_start, category)) AS window_rows,
       coalesce(sum(len(keywords)), 0)::BIGINT AS keyword_count, count(*) FILTER (breaking) AS breaking_count
FROM feed GROUP BY 1
