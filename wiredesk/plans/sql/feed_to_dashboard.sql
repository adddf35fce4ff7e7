WITH bars AS (
    SELECT 'sources' AS chart, 10 AS bars, nullif(source, '') AS label, count(*) AS n FROM feed GROUP BY source
    UNION ALL
    SELECT 'keywords', 15, word, count(*) FROM (SELECT unnest(keywords) AS word FROM feed) GROUP BY word
),
cells AS (
    SELECT category AS series, window_start, count(*) AS n FROM feed
    WHERE category <> '' AND window_start + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM feed) GROUP BY ALL
),
grid AS (SELECT * FROM (SELECT DISTINCT series FROM cells), (SELECT DISTINCT window_start FROM cells))
SELECT chart, NULL::VARCHAR AS series,
       (row_number() OVER (PARTITION BY chart ORDER BY n DESC, label NULLS LAST))::INT AS pos, label, n
FROM bars QUALIFY pos <= bars.bars
UNION ALL
SELECT 'timeline', series, (row_number() OVER (PARTITION BY series ORDER BY window_start))::INT,
       strftime(window_start, '%H:%M'), coalesce(n, 0)
FROM grid LEFT JOIN cells USING (series, window_start)
