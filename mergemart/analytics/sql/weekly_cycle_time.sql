-- Mean cycle time per repository and week of merging.
SELECT
    repo_full_name,
    week_start,
    strftime(week_start, '%Y-W%V') AS week,
    count(*) AS pr_count,
    ((2 * sum(hundredths) + pr_count) // (2 * pr_count) * 0.01)::DECIMAL(10, 2) AS avg_cycle_hours,
    ((sum(hundredths) + 12 * pr_count) // (24 * pr_count) * 0.01)::DECIMAL(10, 2) AS avg_cycle_days
FROM (
    SELECT *, date_trunc('week', merged_at)::DATE AS week_start, (cycle_time_hours * 100)::BIGINT AS hundredths
    FROM pull_request_facts
    WHERE merged_at IS NOT NULL
)
GROUP BY repo_full_name, week_start
