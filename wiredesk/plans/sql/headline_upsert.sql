SELECT id, event_time, source, category, headline, url, ingest_time FROM stored WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY event_time DESC, ingest_time DESC, headline DESC NULLS LAST, category DESC NULLS LAST,
             source DESC NULLS LAST, url DESC NULLS LAST
) = 1
