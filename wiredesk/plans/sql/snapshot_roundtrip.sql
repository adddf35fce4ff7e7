SELECT window_start, window_end, nullif(category, '') AS category, count FROM minutes
