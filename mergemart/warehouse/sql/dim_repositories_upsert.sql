-- The repository dimension, keyed by name, after all descriptions.
SELECT
    full_name,
    github_repo_id,
    split_part(full_name, '/', 1) AS org_name,
    split_part(full_name, '/', 2) AS repo_name,
    default_branch,
    l.language,
    is_private
FROM latest_repo_metadata
LEFT JOIN repository_languages l USING (full_name)
WHERE contains(full_name, '/')
