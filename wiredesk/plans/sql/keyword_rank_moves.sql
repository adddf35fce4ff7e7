WITH daily AS (SELECT event_time::DATE AS event_date, word, count(*) AS freq FROM mentions GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY freq DESC, word) AS rank FROM daily)
SELECT today.event_date, today.word, today.rank, today.freq,
       earlier.rank AS previous_rank, coalesce(earlier.freq, 0) AS previous_freq
FROM ranked today
LEFT JOIN ranked earlier ON earlier.word = today.word AND earlier.event_date = today.event_date - 1
WHERE today.rank <= 30
