WITH leaders AS (SELECT word FROM mentions GROUP BY word ORDER BY count(*) DESC, word LIMIT 15)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY max(event_time) DESC, headline))::INT AS pos,
       headline, max(event_time) AS last_seen, count(*) AS copies
FROM holdings JOIN leaders USING (word) GROUP BY word, headline QUALIFY pos <= 5
