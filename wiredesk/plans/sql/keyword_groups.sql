WITH RECURSIVE held AS MATERIALIZED (SELECT row_id, word, count(*) OVER (PARTITION BY word) AS n FROM holdings),
links AS MATERIALIZED (
    SELECT a.word, b.word AS other, b.n
    FROM held a JOIN held b ON a.row_id = b.row_id AND a.word <> b.word
    GROUP BY a.word, b.word, a.n, b.n HAVING count(*) >= 3 AND 3 * count(*) >= a.n + b.n - count(*)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.word, links.other, links.n FROM reached JOIN links ON links.word = reached.other
)
SELECT word, first(other ORDER BY n DESC, other) AS lead_word, count(*) AS group_size FROM reached GROUP BY word
