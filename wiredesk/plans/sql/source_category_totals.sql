SELECT event_date, ['source_category', 'source', 'category', 'total'][grouping(source, category) + 1] AS level,
       source, category, count(*) AS headline_count, count(*) FILTER (breaking) AS breaking_count
FROM (SELECT *, event_time::DATE AS event_date FROM stored)
GROUP BY event_date, CUBE (source, category)
