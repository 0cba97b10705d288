-- One row per user id, under the login that appeared last.
SELECT user_id AS github_user_id, login, NULL::VARCHAR AS display_name, NULL::VARCHAR AS avatar_url, 'User' AS user_type
FROM first_user_sightings
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY turn DESC, ingest_pos DESC) = 1
