-- Both event logs, with each event's place in the order of arrival.
SELECT *, row_number() OVER (ORDER BY created_at, log_name, log_event_id) AS place,
       log_name || ':' || event_type AS kind
FROM (SELECT 'auth' AS log_name, auth_event_id AS log_event_id, * FROM auth_events
      UNION ALL BY NAME
      SELECT 'watch' AS log_name, event_id AS log_event_id, * FROM user_events)
