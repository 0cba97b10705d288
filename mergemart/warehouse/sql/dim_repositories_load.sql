-- One row per repository name that can be split.
SELECT
    full_name,
    stand_in_id AS github_repo_id,
    split_part(full_name, '/', 1) AS org_name,
    split_part(full_name, '/', 2) AS repo_name,
    'main' AS default_branch,
    NULL::VARCHAR AS language,
    false AS is_private
FROM stand_in_repo_ids
WHERE contains(full_name, '/') AND full_name IN (SELECT repo_full_name FROM raw_pull_requests)
