SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word))::INT AS rank,
       word, count(*) AS freq
FROM mentions GROUP BY category, word QUALIFY rank <= 15
