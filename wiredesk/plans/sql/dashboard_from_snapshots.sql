WITH bar_charts(folder, chart, bars) AS (VALUES ('by_source', 'sources', 10), ('trending_keywords', 'keywords', 15)),
cells AS (
    SELECT run_id, label AS series, window_start, sum(n)::BIGINT AS n
    FROM snapshot_rows WHERE folder = 'by_window' AND label IS NOT NULL GROUP BY ALL
)
SELECT run_id, chart, NULL::VARCHAR AS series,
       (row_number() OVER (PARTITION BY run_id, chart ORDER BY n DESC, label NULLS LAST))::INT AS pos, label, n
FROM snapshot_rows JOIN bar_charts USING (folder) QUALIFY pos <= bars
UNION ALL
SELECT run_id, 'timeline', series, (row_number() OVER (PARTITION BY run_id, series ORDER BY window_start))::INT,
       strftime(window_start, '%H:%M'), coalesce(n, 0)
FROM (SELECT DISTINCT run_id, series FROM cells)
JOIN (SELECT DISTINCT run_id, window_start FROM cells) USING (run_id)
LEFT JOIN cells USING (run_id, series, window_start)
