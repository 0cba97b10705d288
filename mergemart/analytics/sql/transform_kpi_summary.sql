-- Overall figures over the clean records.
SELECT
    count(*) AS pr_count,
    count(merged_at) AS merged_count,
    avg(cycle_time_hours) AS avg_cycle_hours,
    avg_cycle_hours / 24 AS avg_cycle_days,
    count(*) FILTER (f.is_reviewed) AS reviewed_count,
    100 * reviewed_count / nullif(pr_count, 0) AS review_coverage_pct,
    (SELECT count(*) FROM review_clean) AS review_count,
    (SELECT count(*) FROM review_clean WHERE is_first_review) AS first_review_count,
    (SELECT avg(response_time_hours) FROM review_clean WHERE is_first_review) AS avg_first_response_hours,
    count(DISTINCT repo_full_name) AS repo_count,
    (SELECT count(DISTINCT login) FROM user_sightings) AS user_count
FROM pr_clean
JOIN pr_reviewed_flag f USING (repo_full_name, pr_number)
