-- The rows offered to, skipped by and stored in each table.
SELECT 'dim_date' AS table_name, count(*) AS offered, 0::BIGINT AS skipped, count(*) AS row_count
FROM calendar_days
UNION ALL
SELECT 'dim_repositories', count(*), count(*) FILTER (NOT contains(repo_full_name, '/')),
    (SELECT count(*) FROM dim_repositories_load)
FROM (SELECT DISTINCT repo_full_name FROM raw_pull_requests)
UNION ALL
SELECT 'dim_users', count(*), count(*) - count(user_id), (SELECT count(*) FROM dim_users_load)
FROM first_user_sightings
UNION ALL
SELECT 'fact_pull_requests', count(*), count(reason), (SELECT count(*) FROM pull_request_facts)
FROM screened_pull_requests SEMI JOIN current_pull_requests USING (ingest_pos)
UNION ALL
SELECT 'fact_reviews', count(*), count(reason), (SELECT count(*) FROM fact_reviews_load)
FROM screened_reviews
UNION ALL
SELECT 'fact_daily_repo_metrics', count(*), count(*) - count(open_prs), count(open_prs)
FROM (SELECT DISTINCT repo_full_name, date_key FROM pr_clean) LEFT JOIN daily_activity USING (repo_full_name, date_key)
