SELECT id, timestamp, source, category, headline, url, event_time FROM feed
