SELECT make_timestamp(epoch_us(ingest_time))::DATE AS ingest_date, count(DISTINCT file_id) AS input_files,
       count(*) FILTER (blank) AS blank_lines, count(*) FILTER (NOT blank) AS kept_lines,
       coalesce(sum(strlen(line)) FILTER (NOT blank), 0)::BIGINT AS kept_bytes
FROM feed_json GROUP BY 1
