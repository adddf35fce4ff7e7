WITH slid AS (SELECT window_start - to_minutes(age) AS window_start, category FROM stored, range(5) t(age))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, category, count(*) AS count FROM slid
WHERE window_start + INTERVAL 7 MINUTE <= (SELECT max(event_time) FROM stored) GROUP BY window_start, category
