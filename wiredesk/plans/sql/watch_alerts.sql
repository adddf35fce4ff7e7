WITH wanted AS (
    SELECT DISTINCT term_id, desk, word
    FROM (SELECT *, unnest(regexp_extract_all(lower(term), '[a-z]{3,}')) AS word FROM watch_terms WHERE kind = 'words')
    ANTI JOIN stop_words USING (word)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY term_id) AS needed FROM wanted)
SELECT term_id, desk, event_time, id, source, headline FROM holdings JOIN sized USING (word)
GROUP BY row_id, needed, term_id, desk, event_time, id, source, headline HAVING count(*) = needed
