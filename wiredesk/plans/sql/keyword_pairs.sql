WITH held AS MATERIALIZED (SELECT row_id, word, count(*) OVER (PARTITION BY word) AS n FROM holdings)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT row_id) FROM held) / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.row_id = b.row_id AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n HAVING together >= 5
