-- Nulls and lengths of each limited text column.
WITH limits(source, column_name, max_allowed) AS (
    VALUES
        ('raw_pull_requests', 'repo_full_name', 512), ('raw_pull_requests', 'title', 1024),
        ('raw_pull_requests', 'state', 20), ('raw_pull_requests', 'author_login', 255),
        ('raw_pull_requests', 'base_branch', 255), ('raw_pull_requests', 'head_branch', 255),
        ('raw_pull_requests', 'merge_commit_sha', 40), ('raw_pull_requests', 'run_id', 255),
        ('raw_reviews', 'repo_full_name', 512), ('raw_reviews', 'reviewer_login', 255),
        ('raw_reviews', 'state', 30), ('raw_reviews', 'commit_id', 40),
        ('raw_reviews', 'html_url', 1024), ('raw_reviews', 'run_id', 255)
), records AS (
    SELECT 'raw_pull_requests' AS source, to_json(p) AS record FROM raw_pull_requests p
    UNION ALL
    SELECT 'raw_reviews', to_json(r) FROM raw_reviews r
)
SELECT
    source, column_name, max_allowed,
    count(record) - count(record ->> column_name) AS null_count,
    count(*) FILTER (length(record ->> column_name) > max_allowed) AS too_long,
    max(length(record ->> column_name))::INTEGER AS max_length
FROM limits
LEFT JOIN records USING (source)
GROUP BY ALL
