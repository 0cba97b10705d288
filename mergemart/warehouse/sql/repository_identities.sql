-- The repository that each loadable name stands for, under its current name.
WITH current_names AS (
    SELECT github_repo_id, arg_max(full_name, ingest_pos) AS current_name
    FROM repo_metadata
    WHERE contains(full_name, '/')
    GROUP BY ALL
)
SELECT
    full_name AS repo_full_name,
    coalesce(github_repo_id, stand_in_id) AS repository_id,
    coalesce(current_name, full_name) AS repository_name,
    repository_id || ' ' || repository_name AS repository
FROM latest_repo_metadata
FULL JOIN stand_in_repo_ids USING (full_name)
LEFT JOIN current_names USING (github_repo_id)
WHERE contains(full_name, '/')
