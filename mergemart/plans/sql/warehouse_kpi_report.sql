-- The five headline figures per repository and week.
WITH merges AS (
    SELECT
        repo_full_name,
        date_trunc('week', merged_at)::DATE AS week_start,
        count(*) AS merged,
        ((2 * sum((cycle_time_hours * 100)::BIGINT) + merged) // (2 * merged) * 0.01)::DECIMAL(10, 2) AS avg_cycle_hours,
        ((2000 * count(*) FILTER (is_reviewed) + merged) // (2 * merged) * 0.1)::DECIMAL(4, 1) AS coverage_pct
    FROM fact_pull_requests_load
    WHERE merged_at IS NOT NULL
    GROUP BY 1, 2
), responses AS (
    SELECT
        repo_full_name,
        date_trunc('week', submitted_at)::DATE AS week_start,
        count(*) AS firsts,
        ((2 * sum((response_time_hours * 100)::BIGINT) + firsts) // (2 * firsts) * 0.01)::DECIMAL(10, 2)
            AS avg_response_hours
    FROM fact_reviews_load
    WHERE is_first_review
    GROUP BY 1, 2
), snapshots AS (
    SELECT
        repo_full_name,
        date_trunc('week', strptime(date_key::VARCHAR, '%Y%m%d'))::DATE AS week_start,
        arg_max(test_file_count, date_key) AS files
    FROM daily_metrics_with_test_files
    WHERE test_coverage_ratio IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    repo_full_name, week_start, coalesce(merged, 0) AS merged_prs, avg_cycle_hours, coverage_pct,
    coalesce(firsts, 0) AS first_reviews, avg_response_hours, files AS test_file_count, test_file_change
FROM merges
FULL JOIN responses USING (repo_full_name, week_start)
FULL JOIN (
    SELECT *, files - lag(files) OVER (PARTITION BY repo_full_name ORDER BY week_start) AS test_file_change
    FROM snapshots
) USING (repo_full_name, week_start)
