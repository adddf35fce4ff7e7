WITH objects AS (
    SELECT line_id, ingest_time::DATE AS ingest_date, doc, count(*) OVER (PARTITION BY ingest_time::DATE) AS total
    FROM feed_fields WHERE doc IS NOT NULL
),
declared_fields AS (SELECT unnest(['id', 'timestamp', 'source', 'category', 'headline', 'url']) AS field),
members AS (
    SELECT line_id, member.key AS field, member.id::BIGINT AS place,
           CASE
               WHEN member.type = 'VARCHAR' THEN 'string'
               WHEN member.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(member.type)
               ELSE 'number'
           END AS json_type
    FROM objects, json_each(doc) AS member
    UNION ALL SELECT line_id, field, -1, 'missing' FROM objects, declared_fields
),
last_values AS (SELECT line_id, field, arg_max(json_type, place) AS json_type FROM members GROUP BY line_id, field)
SELECT ingest_date, field, json_type, field IN (SELECT field FROM declared_fields) AS declared, count(*) AS line_count,
       min(line_id) AS first_line_id, count(*) / min(total) AS share,
       ingest_date = min(ingest_date) OVER (PARTITION BY field, json_type) AS is_new
FROM last_values JOIN objects USING (line_id)
GROUP BY ingest_date, field, json_type
