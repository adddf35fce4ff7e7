WITH tokens AS (SELECT unnest(regexp_extract_all(lowered, '[\p{L}\p{M}]{3,}')) AS word FROM stored)
SELECT word, count(*) AS freq FROM tokens ANTI JOIN stop_words USING (word) GROUP BY word
