WITH carried AS (SELECT story, source, min(event_time) AS since, count(*) AS n FROM storied GROUP BY ALL)
SELECT story, first(source ORDER BY since, source) AS first_source, min(since) AS first_time,
       list(since ORDER BY since)[2] AS second_time, count(*) AS source_count, sum(n)::BIGINT AS headline_count
FROM carried GROUP BY story HAVING source_count >= 2
