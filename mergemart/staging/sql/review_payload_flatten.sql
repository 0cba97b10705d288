-- One flat record per readable review payload.
SELECT
    ingest_pos,
    integers['$.id'] AS github_review_id,
    pr_number,
    owner || '/' || repo AS repo_full_name,
    strings['$.user.login'] AS reviewer_login,
    integers['$.user.id'] AS reviewer_id,
    strings['$.state'] AS state,
    strings['$.submitted_at'] AS submitted_at,
    strings['$.commit_id'] AS commit_id,
    strings['$.html_url'] AS html_url,
    coalesce(length(strings['$.body']), 0) AS body_length,
    extracted_at
FROM payload_values
WHERE source = 'review_payloads'
