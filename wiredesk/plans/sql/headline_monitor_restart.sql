WITH runs AS (SELECT *, ingest_time::DATE < (SELECT max(ingest_time)::DATE FROM stored) AS in_first FROM stored),
late AS (
    SELECT *, NOT in_first
              AND window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM runs WHERE in_first) AS dropped
    FROM runs
),
leaders AS (SELECT word, count(*) AS n FROM mentions GROUP BY word ORDER BY n DESC, word LIMIT 30)
SELECT 'by_window' AS result, category AS label, window_start, count(*) AS n FROM late
WHERE dropped IS NOT TRUE AND window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM stored)
GROUP BY category, window_start
UNION ALL SELECT 'by_source', source, NULL, count(*) FROM stored GROUP BY source
UNION ALL SELECT 'trending_keywords', word, NULL, n FROM leaders
UNION ALL SELECT 'breaking', source, NULL, count(*) FROM stored WHERE breaking GROUP BY source
