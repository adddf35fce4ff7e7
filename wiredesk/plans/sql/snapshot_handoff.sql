WITH runs AS (SELECT ingest_time::DATE AS run_date, max(event_time) AS newest FROM stored GROUP BY run_date),
written AS (
    SELECT run_date AS written_on, 'by_window' AS folder, category AS label, window_start, count(*) AS n
    FROM stored JOIN runs ON ingest_time::DATE = run_date
    WHERE window_start + INTERVAL 3 MINUTE <= newest GROUP BY run_date, category, window_start
    UNION ALL SELECT ingest_time::DATE, 'by_source', source, NULL, count(*) FROM stored GROUP BY 1, source
    UNION ALL SELECT day, 'trending_keywords', word, NULL, n
    FROM (SELECT ingest_time::DATE AS day, word, count(*) AS n FROM mentions GROUP BY day, word)
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, word) <= 30
)
SELECT run_date, folder, nullif(label, '') AS label, window_start, n
FROM runs JOIN written ON written_on <= run_date
QUALIFY written_on = max(written_on) OVER (PARTITION BY run_date, folder)
