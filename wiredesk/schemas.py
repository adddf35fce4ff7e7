"""Explicit DDL schemas, so no job needs an extra pass over the data for schema inference."""

# Feed record schema. Publishers may omit any field.
RECORD_FIELDS = {
    "id": "string",
    "timestamp": "timestamp",
    "source": "string",
    "category": "string",
    "headline": "string",
    "url": "string",
}

# Schemas of the monitor's CSV snapshots, keyed by folder name.
SNAPSHOT_FIELDS = {
    "by_source": {"source": "string", "headline_count": "bigint"},
    "trending_keywords": {"word": "string", "freq": "bigint"},
    "by_window": {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "category": "string",
        "count": "bigint",
    },
}


def to_ddl(fields: dict[str, str]) -> str:
    """Render a mapping from field name to type as a DDL schema."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


HEADLINES = f"{to_ddl(RECORD_FIELDS)}, ingest_time timestamp"
FEED_LINES = (
    "line_id bigint, file_id bigint, line_no int, line string, ingest_time timestamp"
)
SNAPSHOT_LINES = (
    "line_id bigint, run_id bigint, folder string, file_name string, written_at timestamp, "
    "line_no int, line string"
)
STOP_WORDS = "word string"
WATCH_TERMS = "term_id bigint, desk string, kind string, term string"
