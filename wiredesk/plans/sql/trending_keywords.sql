SELECT word, count(*) AS freq FROM mentions GROUP BY word ORDER BY freq DESC, word LIMIT 30
