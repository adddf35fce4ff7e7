SELECT * FROM minutes WHERE window_end <= (SELECT max(event_time) FROM stored) - INTERVAL 2 MINUTE
