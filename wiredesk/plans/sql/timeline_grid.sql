WITH cells AS (SELECT * FROM minutes WHERE category IS NOT NULL),
grid AS (SELECT * FROM (SELECT DISTINCT window_start FROM cells), (SELECT DISTINCT category FROM cells))
SELECT window_start, strftime(window_start, '%H:%M') AS label, category, coalesce(count, 0) AS count
FROM grid LEFT JOIN cells USING (window_start, category)
