-- The true counts behind the approximate numbers of contributors.
SELECT
    ['org_month', 'org', 'month', 'total'][grouping(org, period) + 1] AS level,
    coalesce(org, 'ALL') AS org_name,
    coalesce(period, 'ALL') AS month,
    count(DISTINCT login) AS contributors
FROM (
    SELECT split_part(repo_full_name, '/', 1) AS org, strftime(created_at, '%Y-%m') AS period, author_login AS login
    FROM typed_pull_requests
    UNION ALL
    SELECT split_part(repo_full_name, '/', 1), strftime(submitted_at, '%Y-%m'), reviewer_login
    FROM typed_reviews
)
WHERE period IS NOT NULL AND login IS NOT NULL
GROUP BY CUBE (org, period)
HAVING contributors > 0
