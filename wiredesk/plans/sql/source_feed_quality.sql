SELECT ingest_time::DATE AS ingest_date, source, count(*) AS row_count,
       count(*) FILTER (coalesce(id, '') = '') AS no_id,
       count(*) FILTER (timestamp IS NULL) AS no_timestamp,
       count(*) FILTER (coalesce(category, '') = '') AS no_category,
       count(*) FILTER (coalesce(headline, '') = '') AS no_headline,
       count(*) FILTER (timestamp > ingest_time) AS ahead_count,
       count(nullif(id, '')) - count(DISTINCT nullif(id, '')) AS repeat_count
FROM stored GROUP BY 1, 2
