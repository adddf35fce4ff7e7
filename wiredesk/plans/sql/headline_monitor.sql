WITH leaders AS (
    SELECT word, count(*) AS n FROM (SELECT unnest(keywords) AS word FROM feed)
    GROUP BY word ORDER BY n DESC, word LIMIT 30
)
SELECT 'by_window' AS result, category AS label, window_start, count(*) AS n FROM feed
WHERE window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM feed) GROUP BY category, window_start
UNION ALL SELECT 'by_source', source, NULL, count(*) FROM feed GROUP BY source
UNION ALL SELECT 'trending_keywords', word, NULL, n FROM leaders
UNION ALL SELECT 'breaking', source, NULL, count(*) FROM feed WHERE breaking GROUP BY source
