-- PRs by repository language and size band.
SELECT
    coalesce(l.language, 'unknown') AS language,
    CASE
        WHEN lines IS NULL THEN 'unknown'
        WHEN lines < 10 THEN 'xs'
        WHEN lines < 100 THEN 's'
        WHEN lines < 1000 THEN 'm'
        ELSE 'l'
    END AS size_band,
    count(*) AS pr_count,
    count(merged_at) AS merged_count,
    avg(review_count) AS avg_reviews,
    median(cycle_seconds) FILTER (cycle_seconds >= 0) / 3600 AS median_cycle_hours
FROM (SELECT *, lines_added::BIGINT + lines_deleted AS lines FROM current_pull_requests) p
JOIN time_to_first_review USING (repo_full_name, pr_number)
LEFT JOIN repository_languages l ON l.full_name = p.repo_full_name
GROUP BY ALL
