-- The nightly PR and review facts per repository and day, beside that day's activity.
SELECT
    repo_full_name, date_key, coalesce(p.facts, 0) AS pr_facts, coalesce(r.facts, 0) AS review_facts,
    open_prs, merged_prs, total_commits, active_contributors
FROM (
    SELECT repo_full_name, strftime(created_at, '%Y%m%d')::INTEGER AS date_key, count(*) AS facts
    FROM daily_incremental_load
    GROUP BY ALL
) p
FULL JOIN (SELECT repo_full_name, date_key, count(*) AS facts FROM incremental_review_facts GROUP BY ALL) r
    USING (repo_full_name, date_key)
FULL JOIN daily_activity USING (repo_full_name, date_key)
