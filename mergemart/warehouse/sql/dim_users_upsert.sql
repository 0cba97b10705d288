-- The user dimension after all profiles.
SELECT *, count(*) OVER (PARTITION BY login) > 1 AS login_clash
FROM (
    SELECT
        github_user_id,
        last(login ORDER BY ingest_pos) AS login,
        last(display_name ORDER BY ingest_pos) FILTER (display_name IS NOT NULL) AS display_name,
        last(avatar_url ORDER BY ingest_pos) FILTER (avatar_url IS NOT NULL) AS avatar_url,
        last(coalesce(user_type, 'User') ORDER BY ingest_pos) AS user_type,
        first(extracted_at ORDER BY ingest_pos) AT TIME ZONE 'UTC' AS first_seen_at,
        last(extracted_at ORDER BY ingest_pos) AT TIME ZONE 'UTC' AS updated_at
    FROM user_profiles p
    WHERE coalesce(p.user_type, 'User') IN ('User', 'Bot', 'Organization')
    GROUP BY github_user_id
)
