-- Every repository description, with its times as UTC timestamps and its defaults filled in.
SELECT
    ingest_pos, github_repo_id, full_name, language,
    coalesce(default_branch, 'main') AS default_branch,
    coalesce(is_private, false) AS is_private,
    CASE WHEN regexp_full_match(COLUMNS('^(created|updated)_at$'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime(COLUMNS('^(created|updated)_at$'), '%Y-%m-%dT%H:%M:%SZ') END
FROM repo_metadata
