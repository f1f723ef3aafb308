SELECT event_id, user_id, movie_id,
       if(isnan(watch_duration_seconds), 0, least(greatest(watch_duration_seconds, 0), 600))
           AS seconds_capped,
       ln(1 + seconds_capped) / ln(601) AS label
FROM user_events
