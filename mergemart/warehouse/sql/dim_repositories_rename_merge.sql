-- The repository dimension, keyed by id, after all descriptions.
SELECT *, count(*) OVER (PARTITION BY full_name) > 1 AS name_clash
FROM (
    SELECT
        github_repo_id,
        full_name,
        split_part(full_name, '/', 1) AS org_name,
        split_part(full_name, '/', 2) AS repo_name,
        default_branch, language, is_private,
        first_value(created_at) OVER (PARTITION BY github_repo_id ORDER BY ingest_pos) AS created_at,
        updated_at
    FROM typed_repo_metadata
    WHERE contains(full_name, '/')
    QUALIFY row_number() OVER (PARTITION BY github_repo_id ORDER BY ingest_pos DESC) = 1
)
