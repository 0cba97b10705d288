-- Time to the first review per repository.
SELECT
    full_name AS repo_full_name,
    count(github_review_id) AS first_review_count,
    (((sum(response_time_hours) * 200)::BIGINT + first_review_count) // nullif(2 * first_review_count, 0) * 0.01)
        ::DECIMAL(10, 2) AS avg_response_hours,
    min(response_time_hours) AS min_response_hours,
    max(response_time_hours) AS max_response_hours
FROM dim_repositories_load r
LEFT JOIN fact_reviews_load f ON f.repo_full_name = r.full_name AND f.is_first_review
GROUP BY full_name
