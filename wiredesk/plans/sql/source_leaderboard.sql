SELECT source, count(*) AS headline_count, row_number() OVER (ORDER BY count(*) DESC, source NULLS LAST) AS rank
FROM stored GROUP BY source
