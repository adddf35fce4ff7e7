SELECT line_id, file_id,
       CASE
           WHEN blank THEN 'blank'
           WHEN doc IS NULL THEN 'malformed'
           WHEN stamp IS NOT NULL AND timestamp IS NULL THEN 'bad_timestamp'
           WHEN id || stamp || source || category || headline || url IS NULL THEN 'incomplete'
           ELSE 'ok'
       END AS status
FROM feed_fields
