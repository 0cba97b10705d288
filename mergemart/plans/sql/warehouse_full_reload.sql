-- Every repository, each PR weighing in the mean as often as it has reviews, and at least once.
SELECT
    full_name AS repo_full_name,
    org_name,
    count(github_pr_id) AS pr_count,
    coalesce(sum(reviews), 0)::BIGINT AS review_count,
    ((sum(hundredths * weight) + 5 * sum(weight)) // (10 * sum(weight)) * 0.1)::DECIMAL(10, 1) AS avg_cycle_hours,
    ((2000 * count(*) FILTER (is_reviewed) + pr_count) // nullif(2 * pr_count, 0) * 0.1)::DECIMAL(4, 1)
        AS review_coverage_pct
FROM dim_repositories_load r
LEFT JOIN (
    SELECT *, CASE WHEN hundredths IS NOT NULL THEN greatest(reviews, 1) END AS weight FROM reviews_per_fact
) f ON f.repo_full_name = r.full_name
GROUP BY full_name, org_name
