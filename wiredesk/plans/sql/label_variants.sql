WITH spellings AS (
    SELECT 'source' AS field, source AS variant, count(*) AS headline_count FROM stored GROUP BY source
    UNION ALL
    SELECT 'category', category, count(*) FROM stored GROUP BY category
)
SELECT *, first(variant) OVER alike AS usual, first(headline_count) OVER alike AS usual_count
FROM spellings
WINDOW alike AS (
    PARTITION BY field, trim(regexp_replace(lower(variant), '\s+', ' ', 'g'), ' ')
    ORDER BY headline_count DESC, variant
)
QUALIFY variant <> usual
