WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, ingest_time, headline) AS nth,
           count(*) OVER (PARTITION BY id) AS total
    FROM worded WHERE id <> '' AND headline IS NOT NULL
)
SELECT id, a.event_time AS published_at, b.event_time AS corrected_at,
       a.headline AS first_headline, b.headline AS latest_headline,
       coalesce(array_to_string(
           list_sort(list_distinct([w FOR w IN b.keywords IF NOT list_contains(a.keywords, w)])), ' '
       ), '') AS words_added,
       coalesce(array_to_string(
           list_sort(list_distinct([w FOR w IN a.keywords IF NOT list_contains(b.keywords, w)])), ' '
       ), '') AS words_removed
FROM (SELECT * FROM versions WHERE nth = 1) a JOIN (SELECT * FROM versions WHERE nth = total) b USING (id)
WHERE a.headline <> b.headline
