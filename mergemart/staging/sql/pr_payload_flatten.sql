-- One flat record per readable PR payload, with its size from the detail response.
SELECT
    p.ingest_pos,
    integers['$.id'] AS github_pr_id,
    p.owner || '/' || p.repo AS repo_full_name,
    integers['$.number'] AS pr_number,
    strings['$.title'] AS title,
    strings['$.state'] AS state,
    CASE
        WHEN json_type(doc, '$.draft') IS NULL THEN false
        WHEN json_type(doc, '$.draft') = 'BOOLEAN' THEN (doc ->> '$.draft') = 'true'
    END AS draft,
    strings['$.user.login'] AS author_login,
    integers['$.user.id'] AS author_id,
    strings['$.base.ref'] AS base_branch,
    strings['$.head.ref'] AS head_branch,
    d.merge_commit_sha,
    strings['$.created_at'] AS created_at,
    strings['$.updated_at'] AS updated_at,
    strings['$.merged_at'] AS merged_at,
    strings['$.closed_at'] AS closed_at,
    d.additions::BIGINT AS lines_added,
    d.deletions::BIGINT AS lines_deleted,
    d.changed_files::BIGINT AS changed_files,
    integers['$.commits'] AS commits,
    integers['$.comments'] AS comments,
    integers['$.review_comments'] AS review_comments,
    p.extracted_at
FROM payload_values p
LEFT JOIN pr_details d
    ON d.owner = p.owner AND d.repo = p.repo AND d.pr_number = integers['$.number']
    AND d.extracted_at AT TIME ZONE 'UTC' = p.extracted_at
WHERE source = 'pr_payloads'
QUALIFY row_number() OVER (PARTITION BY p.ingest_pos ORDER BY d.ingest_pos DESC) = 1
