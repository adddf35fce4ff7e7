SELECT window_start, category, count,
       window_end <= (SELECT max(event_time) FROM stored) - INTERVAL 2 MINUTE AS is_final
FROM minutes
