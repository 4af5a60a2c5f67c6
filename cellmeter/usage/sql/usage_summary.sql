SELECT * EXCLUDE (window_seconds) FROM {{windowed_summaries}} WHERE window_seconds = 900
