-- The PRs whose fetched reviews differ from the reported total.
SELECT
    repo_full_name,
    pr_number,
    review_count AS reported_count,
    coalesce(fetched, 0) AS fetched_count,
    CASE
        WHEN p.pr_number IS NULL THEN 'unlisted_pr'
        WHEN review_count IS NULL THEN 'total_unknown'
        WHEN fetched_count < review_count THEN 'reviews_missing'
        ELSE 'reviews_extra'
    END AS finding
FROM graphql_pull_requests_flatten p
FULL JOIN (SELECT repo_full_name, pr_number, count(*) AS fetched FROM graphql_reviews_flatten GROUP BY ALL)
    USING (repo_full_name, pr_number)
WHERE fetched_count IS DISTINCT FROM review_count
