WITH cut AS (SELECT row_id, regexp_extract_all(lowered, '[a-z]+') AS tokens FROM worded),
kept AS MATERIALIZED (
    SELECT * FROM (SELECT row_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word FROM cut)
    WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
),
twos AS (
    SELECT a.row_id, a.pos, a.word || ' ' || b.word AS phrase
    FROM kept a JOIN kept b ON b.row_id = a.row_id AND b.pos = a.pos + 1
),
phrases AS (
    SELECT 2 AS word_count, phrase FROM twos
    UNION ALL
    SELECT 3, phrase || ' ' || word FROM twos JOIN kept ON kept.row_id = twos.row_id AND kept.pos = twos.pos + 2
)
SELECT word_count, (row_number() OVER (PARTITION BY word_count ORDER BY count(*) DESC, phrase))::INT AS rank,
       phrase, count(*) AS freq
FROM phrases GROUP BY word_count, phrase QUALIFY rank <= 30
