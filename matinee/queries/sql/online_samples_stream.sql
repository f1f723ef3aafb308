SELECT s.* EXCLUDE (label), l.label
FROM online_samples_build s JOIN watch_labels l USING (event_id)
