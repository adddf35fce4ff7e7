WITH aged AS (
    SELECT word, (epoch_us((SELECT max(event_time) FROM stored)) - epoch_us(event_time)) / 3600e6 AS age FROM mentions
),
scores AS (SELECT word, sum(pow(0.5, age)) AS score FROM aged GROUP BY word)
SELECT word, (row_number() OVER (ORDER BY round(score, 6) DESC, word))::INT AS rank, score
FROM scores QUALIFY rank <= 30
