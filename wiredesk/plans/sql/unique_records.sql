SELECT DISTINCT event_time, id, source, category, headline, url FROM stored
