WITH counts AS (SELECT source, word, count(*) AS freq FROM mentions WHERE source IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT *, freq * ln((SELECT count(DISTINCT source) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY round(score, 6) DESC, word))::INT AS rank,
       word, freq, score
FROM scored QUALIFY rank <= 5
