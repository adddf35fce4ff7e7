WITH bars AS (
    SELECT event_time::DATE AS event_date, word, count(*) AS freq FROM mentions GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY freq DESC, word) <= 15
)
SELECT event_date,
       to_json(list(word ORDER BY freq DESC, word))::VARCHAR AS labels_json,
       to_json(list(freq ORDER BY freq DESC, word))::VARCHAR AS data_json
FROM bars GROUP BY event_date
