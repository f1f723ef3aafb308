SELECT c.*, snapshot_id FROM candidates_exact c JOIN current_user_vectors USING (user_id)
