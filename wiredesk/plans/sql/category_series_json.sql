WITH cells AS (SELECT *, window_start::DATE AS event_date FROM minutes WHERE category IS NOT NULL)
SELECT event_date, category,
       to_json(list(strftime(window_start, '%H:%M') ORDER BY window_start))::VARCHAR AS labels_json,
       to_json(list(coalesce(count, 0) ORDER BY window_start))::VARCHAR AS data_json
FROM (SELECT DISTINCT event_date, window_start FROM cells)
JOIN (SELECT DISTINCT event_date, category FROM cells) USING (event_date)
LEFT JOIN cells USING (event_date, window_start, category)
GROUP BY event_date, category
