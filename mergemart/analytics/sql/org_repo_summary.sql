-- One organisation's repositories, every PR weighing the same.
SELECT
    full_name AS repo_full_name,
    count(github_pr_id) AS pr_count,
    coalesce(sum(reviews), 0)::BIGINT AS review_count,
    ((sum(hundredths) + 5 * count(hundredths)) // nullif(10 * count(hundredths), 0) * 0.1)::DECIMAL(10, 1)
        AS avg_cycle_hours,
    ((2000 * count(*) FILTER (is_reviewed) + pr_count) // nullif(2 * pr_count, 0) * 0.1)::DECIMAL(4, 1)
        AS review_coverage_pct
FROM dim_repositories_load r
LEFT JOIN reviews_per_fact f ON f.repo_full_name = r.full_name
WHERE org_name = 'quorvane'
GROUP BY full_name
