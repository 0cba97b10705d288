-- Delivery figures per organisation and quarter, with subtotals.
WITH facts AS (
    SELECT *, split_part(repo_full_name, '/', 1) AS org, year(created_at) || '-Q' || quarter(created_at) AS period,
        (cycle_time_hours * 100)::BIGINT AS hundredths
    FROM fact_pull_requests_load
)
SELECT
    ['org_quarter', 'org', 'quarter', 'total'][grouping(org, period) + 1] AS level,
    coalesce(org, 'ALL') AS org_name,
    coalesce(period, 'ALL') AS quarter,
    count(*) AS pr_count,
    count(*) FILTER (state = 'merged') AS merged_count,
    count(*) FILTER (isodow(created_at) > 5) AS weekend_count,
    count(DISTINCT author_user_id) AS author_count,
    ((sum(hundredths) + 5 * count(hundredths)) // nullif(10 * count(hundredths), 0) * 0.1)::DECIMAL(10, 1)
        AS avg_cycle_hours,
    ((2000 * count(*) FILTER (is_reviewed) + pr_count) // (2 * pr_count) * 0.1)::DECIMAL(4, 1) AS review_coverage_pct
FROM facts
GROUP BY CUBE (org, period)
HAVING pr_count > 0
