-- Relations that the statements share. Times are UTC wall-clock times, whatever the session's zone.
-- Unicode lower-cases the dotted capital I (304) to i and a combining dot (775); DuckDB would drop the dot.
WITH stops AS (SELECT coalesce(list(word), []) AS words FROM stop_words),
stored AS (
    SELECT id, source, category, headline, url,
           make_timestamp(epoch_us(timestamp)) AS timestamp,
           make_timestamp(epoch_us(ingest_time)) AS ingest_time,
           make_timestamp(epoch_us(coalesce(timestamp, ingest_time))) AS event_time,
           date_trunc('minute', event_time) AS window_start,
           coalesce(regexp_matches(headline, '(?i)^(breaking|urgent|developing|exclusive)'), false) AS breaking,
           lower(replace(headline, chr(304), 'i' || chr(775))) AS lowered
    FROM headlines
),
worded AS (
    SELECT stored.*, row_number() OVER () AS row_id,
           [w FOR w IN regexp_extract_all(lowered, '[a-z]{3,}') IF NOT list_contains(stops.words, w)] AS keywords
    FROM stored, stops
),
mentions AS (SELECT * EXCLUDE (keywords), unnest(keywords) AS word FROM worded),
holdings AS (SELECT * EXCLUDE (keywords), unnest(list_distinct(keywords)) AS word FROM worded),
storied AS (
    SELECT *, array_to_string(keywords, ' ') AS story FROM worded WHERE len(keywords) >= 3 AND source IS NOT NULL
),
minutes AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, category, count(*) AS count
    FROM stored GROUP BY ALL
),
feed_json AS (
    SELECT *, regexp_matches(line, '^\s*$') AS blank,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM feed_lines
),
feed_fields AS (
    SELECT line_id, file_id, blank, doc, make_timestamp(epoch_us(ingest_time)) AS ingest_time,
           doc ->> '$.id' AS id, doc ->> '$.source' AS source, doc ->> '$.category' AS category,
           doc ->> '$.headline' AS headline, doc ->> '$.url' AS url, doc ->> '$.timestamp' AS stamp,
           CASE
               WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN make_timestamp(try_cast(stamp AS BIGINT) * 1000000)
               WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$')
                   THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
               WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d(T[\d:.]+)?$') THEN try_cast(stamp AS TIMESTAMP)
           END AS timestamp
    FROM feed_json
),
feed AS (
    SELECT file_id, id, timestamp, source, category, headline, url, coalesce(timestamp, ingest_time) AS event_time,
           date_trunc('minute', event_time) AS window_start,
           coalesce(regexp_matches(headline, '(?i)^(breaking|urgent|developing|exclusive)'), false) AS breaking,
           lower(replace(headline, chr(304), 'i' || chr(775))) AS lowered,
           [w FOR w IN regexp_extract_all(lowered, '[a-z]{3,}') IF NOT list_contains(stops.words, w)] AS keywords
    FROM feed_fields, stops WHERE NOT blank
),
snapshot_fields AS (
    SELECT run_id, folder, line_id, make_timestamp(epoch_us(written_at)) AS written_at,
           regexp_extract(
               CASE WHEN folder = 'by_window' THEN line ELSE ',,' || line END,
               '^([^,]*),[^,]*,(?:"((?:[^"\\]|\\.)*)"|([^",][^,]*)?),([+-]?\d+)$',
               ['start', 'quoted', 'plain', 'n']
           ) AS f
    FROM snapshot_lines WHERE file_name LIKE 'part-%.csv' AND line_no <> 1
),
snapshot_rows AS (
    SELECT run_id, folder, line_id, written_at, try_cast(f.n AS BIGINT) AS n,
           make_timestamp(epoch_us(try_cast(f.start AS TIMESTAMPTZ))) AS window_start,
           nullif(concat(replace(f.quoted, '\"', '"'), f.plain), '') AS label
    FROM snapshot_fields WHERE n IS NOT NULL AND (folder <> 'by_window' OR window_start IS NOT NULL)
)
