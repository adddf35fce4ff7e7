WITH first_uses AS (SELECT word, source, min(ingest_time) AS since FROM mentions WHERE source IS NOT NULL GROUP BY ALL)
SELECT word, min(since) AS first_seen, list(since ORDER BY since)[3] AS confirmed_at
FROM first_uses GROUP BY word HAVING count(*) >= 3
