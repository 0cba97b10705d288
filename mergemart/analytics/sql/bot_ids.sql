-- The users whose latest profile says that they are bots.
SELECT github_user_id FROM user_profiles GROUP BY ALL HAVING last(user_type ORDER BY ingest_pos) = 'Bot'
