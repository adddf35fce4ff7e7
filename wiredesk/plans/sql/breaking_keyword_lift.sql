SELECT word, count(*) FILTER (breaking) AS breaking_rows, count(*) AS all_rows,
       breaking_rows / all_rows / (SELECT avg(breaking::INT) FROM stored) AS lift
FROM holdings GROUP BY word HAVING breaking_rows >= 5
