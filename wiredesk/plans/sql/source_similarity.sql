WITH counts AS (SELECT source, word, count(*) AS freq FROM mentions WHERE source IS NOT NULL GROUP BY ALL),
profiles AS (SELECT *, sqrt(sum(freq * freq) OVER (PARTITION BY source)) AS norm FROM counts),
cosines AS (
    SELECT a.source, b.source AS other_source, sum(a.freq * b.freq) / (a.norm * b.norm) AS similarity
    FROM profiles a JOIN profiles b ON a.word = b.word AND a.source <> b.source
    GROUP BY a.source, b.source, a.norm, b.norm
)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY round(similarity, 9) DESC, other_source))::INT AS rank,
       other_source, similarity
FROM cosines QUALIFY rank <= 3
