-- A gap-free weekly series of merges.
WITH merges AS (
    SELECT repo_full_name, date_trunc('week', merged_at)::DATE AS week_start, count(*) AS merged
    FROM current_pull_requests
    WHERE year(merged_at) BETWEEN 2020 AND 2030
    GROUP BY ALL
), weeks AS (
    SELECT repo_full_name, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM merges
    GROUP BY repo_full_name
)
SELECT
    repo_full_name,
    week_start,
    strftime(week_start, '%G-W%V') AS iso_week,
    coalesce(merged, 0) AS merge_count,
    merge_count - lag(merge_count) OVER so_far AS change,
    (sum(merged) OVER so_far)::BIGINT AS total_merged
FROM weeks
LEFT JOIN merges USING (repo_full_name, week_start)
WINDOW so_far AS (PARTITION BY repo_full_name ORDER BY week_start)
