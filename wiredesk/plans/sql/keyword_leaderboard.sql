SELECT word, count(*) AS freq, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM mentions GROUP BY word
