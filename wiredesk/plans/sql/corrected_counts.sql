WITH articles AS (
    SELECT * FROM worded
    QUALIFY coalesce(id, '') = '' OR 1 = row_number() OVER (
        PARTITION BY id ORDER BY event_time DESC, ingest_time DESC,
            headline DESC NULLS LAST, category DESC NULLS LAST, source DESC NULLS LAST
    )
)
SELECT 'by_window' AS result, category AS label, window_start, count(*) AS n FROM articles GROUP BY ALL
UNION ALL SELECT 'by_source', source, NULL, count(*) FROM articles GROUP BY source
UNION ALL SELECT 'keywords', word, NULL, count(*) FROM (SELECT unnest(keywords) AS word FROM articles) GROUP BY word
