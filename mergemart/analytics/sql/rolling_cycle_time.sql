-- Trailing 28-day mean and median cycle time.
SELECT DISTINCT
    repo_full_name,
    merged_at::DATE AS merge_date,
    count(*) OVER (PARTITION BY repo_full_name, merged_at::DATE) AS merged_today,
    count(*) OVER period AS merged_28d,
    avg(cycle_seconds) OVER period / 3600 AS mean_hours,
    median(cycle_seconds) OVER period / 3600 AS median_hours
FROM current_pull_requests
WHERE cycle_seconds >= 0
WINDOW period AS (PARTITION BY repo_full_name ORDER BY merged_at::DATE RANGE INTERVAL 27 DAY PRECEDING)
