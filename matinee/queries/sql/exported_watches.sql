SELECT * FROM user_events ASOF JOIN export_times ON created_at <= export_time
