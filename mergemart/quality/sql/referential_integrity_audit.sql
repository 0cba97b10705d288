-- Per link, the clean rows whose target does not exist.
WITH uses AS (
    SELECT 'pr_repository' AS link, repo_full_name AS value,
        repo_full_name IN (SELECT full_name FROM dim_repositories_load) AS found
    FROM pr_clean
    UNION ALL SELECT 'pr_author', author_login, author_login IN (SELECT login FROM dim_users_load) FROM pr_clean
    UNION ALL SELECT 'pr_date', date_key::VARCHAR, date_key IN (SELECT date_key FROM calendar_days) FROM pr_clean
    UNION ALL SELECT 'review_repository', repo_full_name,
        repo_full_name IN (SELECT full_name FROM dim_repositories_load)
    FROM review_clean
    UNION ALL SELECT 'review_reviewer', reviewer_login, reviewer_login IN (SELECT login FROM dim_users_load)
    FROM review_clean
    UNION ALL SELECT 'review_date', date_key::VARCHAR, date_key IN (SELECT date_key FROM calendar_days)
    FROM review_clean
    UNION ALL SELECT 'review_pull_request', repo_full_name || '#' || pr_number, github_pr_id IS NOT NULL
    FROM review_clean LEFT JOIN pr_clean USING (repo_full_name, pr_number)
)
SELECT
    link,
    count(uses.link) AS checked,
    count(uses.link) - count(value) AS null_refs,
    count(value) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT found) AS orphan_keys
FROM unnest([
    'pr_repository', 'pr_author', 'pr_date',
    'review_repository', 'review_reviewer', 'review_date', 'review_pull_request'
]) AS links(link)
LEFT JOIN uses USING (link)
GROUP BY link
