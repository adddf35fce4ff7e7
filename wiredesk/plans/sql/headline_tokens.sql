WITH cut AS (SELECT id, regexp_extract_all(lowered, '[a-z]+') AS tokens FROM stored),
tokens AS (SELECT id, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS word FROM cut)
SELECT *, length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words) AS is_keyword FROM tokens
