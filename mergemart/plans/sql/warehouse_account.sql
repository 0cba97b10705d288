-- What the warehouse holds per repository.
SELECT
    full_name AS repo_full_name,
    count(github_pr_id) AS pr_count,
    count(*) FILTER (state = 'merged') AS merged_count,
    count(*) FILTER (is_reviewed) AS reviewed_count,
    coalesce(sum(lines_added), 0)::BIGINT AS lines_added,
    (SELECT count(*) FROM fact_reviews_load v WHERE v.repo_full_name = full_name) AS review_count,
    (SELECT count(*) FROM fact_reviews_load v WHERE v.repo_full_name = full_name AND is_first_review)
        AS first_review_count,
    (SELECT count(*) FROM daily_activity d WHERE d.repo_full_name = full_name) AS daily_rows
FROM dim_repositories_load r
LEFT JOIN fact_pull_requests_load f ON f.repo_full_name = r.full_name
GROUP BY full_name
