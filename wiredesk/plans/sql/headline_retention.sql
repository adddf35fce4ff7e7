WITH load_dates AS (SELECT DISTINCT ingest_time::DATE AS expiry FROM stored),
records AS (SELECT *, event_time::DATE AS event_date, greatest(event_date + 3, ingest_time::DATE) AS due FROM stored)
SELECT event_date, source, category, count(*) - count(expiry) AS kept_rows, count(expiry) AS expired_rows,
       max(expiry) AS last_expiry
FROM records ASOF LEFT JOIN load_dates ON due <= expiry
GROUP BY event_date, source, category
