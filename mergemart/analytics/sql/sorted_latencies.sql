-- All values behind each row of the approximate percentiles, sorted.
SELECT
    metric,
    CASE grouping(org) WHEN 0 THEN 'org' ELSE 'all' END AS scope,
    coalesce(org, 'ALL') AS org_name,
    list(hours ORDER BY hours) AS sorted_hours
FROM (
    SELECT 'cycle' AS metric, split_part(repo_full_name, '/', 1) AS org, cycle_time_hours AS hours FROM pr_clean
    UNION ALL
    SELECT 'first_review', split_part(repo_full_name, '/', 1), hours_to_first_review FROM time_to_first_review
)
WHERE hours >= 0
GROUP BY GROUPING SETS ((metric, org), (metric))
