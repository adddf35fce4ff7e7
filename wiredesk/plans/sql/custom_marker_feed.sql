WITH markers AS (
    SELECT translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS marker
    FROM watch_terms WHERE kind = 'marker' AND term <> ''
),
folded AS (
    SELECT *, translate(headline, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM worded
)
SELECT event_time, source, category, headline, marker FROM folded JOIN markers ON starts_with(text, marker)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(marker) DESC) = 1
