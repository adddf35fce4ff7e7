WITH steps AS (
    SELECT source, ingest_time AS silent_from,
           lead(ingest_time) OVER (PARTITION BY source ORDER BY ingest_time) AS resumed_at
    FROM (SELECT DISTINCT source, ingest_time FROM stored WHERE source IS NOT NULL)
),
gaps AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(ingest_time) FROM stored))) - epoch_us(silent_from) AS micros
    FROM steps
)
SELECT source, silent_from, resumed_at, micros // 1000000 AS silent_seconds FROM gaps WHERE micros > 3600000000
