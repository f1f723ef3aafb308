SELECT (row_number() OVER (ORDER BY score DESC, event_count DESC, movie_id))::INTEGER
           AS rank_position, *
FROM (SELECT movie_id, sum(watch_duration_seconds) AS score, count(*) AS event_count
      FROM user_events
      GROUP BY movie_id)
QUALIFY rank_position <= 50
