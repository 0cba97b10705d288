-- The daily backlog, by listing every day of every PR's life.
WITH lives AS (
    SELECT
        repo_full_name, merged_at,
        created_at::DATE AS opened_on,
        coalesce(merged_at, closed_at)::DATE AS ended_on,
        least(ended_on, (SELECT max(extracted_at)::DATE FROM typed_pull_requests)) AS last_day
    FROM current_pull_requests
    WHERE year(created_at) >= 2020 AND created_at <= coalesce(merged_at, closed_at, created_at)
)
SELECT
    repo_full_name,
    snapshot_date,
    count(*) FILTER (opened_on = snapshot_date) AS opened_prs,
    count(*) FILTER (ended_on = snapshot_date) AS ended_prs,
    count(merged_at) FILTER (ended_on = snapshot_date) AS merged_prs,
    count(*) FILTER (ended_on IS DISTINCT FROM snapshot_date) AS open_prs
FROM (SELECT *, unnest(generate_series(opened_on, last_day, INTERVAL 1 DAY))::DATE AS snapshot_date FROM lives)
GROUP BY ALL
