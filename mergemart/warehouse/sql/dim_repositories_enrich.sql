-- The repository dimension filled from each name's last description.
SELECT
    full_name,
    coalesce(m.github_repo_id, d.github_repo_id) AS github_repo_id,
    coalesce(m.default_branch, d.default_branch) AS default_branch,
    m.language,
    coalesce(m.is_private, d.is_private) AS is_private,
    m.created_at,
    m.updated_at,
    m.ingest_pos IS NOT NULL AS is_enriched
FROM dim_repositories_load d
LEFT JOIN latest_repo_metadata m USING (full_name)
