-- The facts in which the nightly warehouse and a reload differ.
WITH compared AS (
    SELECT
        'fact_pull_requests' AS table_name,
        repo_full_name || '#' || github_pr_id AS record_key,
        n.state IS NOT NULL AS in_nightly,
        r.state IS NOT NULL AS in_reload,
        concat_ws(
            ',',
            if(n.pr_number <> r.pr_number, 'pr_number', NULL),
            if(n.title IS DISTINCT FROM r.title, 'title', NULL),
            if(n.created_at <> r.created_at, 'created_at', NULL),
            if(n.state <> r.state, 'state', NULL),
            if(n.merged_at IS DISTINCT FROM r.merged_at, 'merged_at', NULL),
            if(n.cycle_time_hours IS DISTINCT FROM r.cycle_time_hours, 'cycle_time_hours', NULL),
            if(n.is_reviewed <> r.is_reviewed, 'is_reviewed', NULL)
        ) AS differing
    FROM daily_incremental_load n
    FULL JOIN fact_pull_requests_load r USING (repo_full_name, github_pr_id)
    UNION ALL
    SELECT
        'fact_reviews',
        github_review_id::VARCHAR,
        n.review_state IS NOT NULL,
        r.review_state IS NOT NULL,
        concat_ws(
            ',',
            if(n.repo_full_name <> r.repo_full_name, 'repo_full_name', NULL),
            if(n.github_pr_id <> r.github_pr_id, 'github_pr_id', NULL),
            if(n.submitted_at <> r.submitted_at, 'submitted_at', NULL),
            if(n.review_state <> r.review_state, 'review_state', NULL),
            if(n.response_time_hours <> r.response_time_hours, 'response_time_hours', NULL),
            if(n.comments_count <> r.comments_count, 'comments_count', NULL),
            if(n.is_first_review <> r.is_first_review, 'is_first_review', NULL)
        )
    FROM incremental_review_facts n
    FULL JOIN fact_reviews_load r USING (github_review_id)
)
SELECT
    table_name,
    record_key,
    CASE WHEN NOT in_reload THEN 'only_nightly' WHEN NOT in_nightly THEN 'only_reload' ELSE 'changed' END AS finding,
    CASE WHEN finding = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE NOT (in_nightly AND in_reload AND differing = '')
