-- The user dimension filled from profiles.
SELECT
    github_user_id,
    u.login,
    last(p.display_name ORDER BY ingest_pos) FILTER (p.display_name IS NOT NULL) AS display_name,
    last(p.avatar_url ORDER BY ingest_pos) FILTER (p.avatar_url IS NOT NULL) AS avatar_url,
    coalesce(
        last(p.user_type ORDER BY ingest_pos) FILTER (p.user_type IN ('User', 'Bot', 'Organization')), 'User'
    ) AS user_type,
    count(ingest_pos) > 0 AS is_enriched
FROM dim_users_load u
LEFT JOIN user_profiles p USING (github_user_id)
GROUP BY github_user_id, u.login
