WITH leaders AS (SELECT word FROM mentions GROUP BY word ORDER BY count(*) DESC, word LIMIT 15),
hourly AS (
    SELECT word, date_trunc('hour', event_time) AS used_in, count(*) AS n
    FROM mentions JOIN leaders USING (word) GROUP BY ALL
),
span AS (SELECT date_trunc('hour', min(ingest_time)) AS earliest, max(ingest_time) AS latest FROM stored),
axis AS (SELECT unnest(generate_series(earliest, latest, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT word, hour_start,
       coalesce(sum(n) FILTER (used_in = hour_start), 0)::BIGINT AS freq,
       coalesce(sum(n) FILTER (used_in <= hour_start), 0)::BIGINT AS running_freq
FROM hourly, axis GROUP BY word, hour_start
