-- The figures of each repository fetched as GraphQL pages, and whether its latest listing reached its end.
WITH RECURSIVE last_pages AS (
    SELECT owner || '/' || repo AS repo_full_name, after_cursor, page_info, nodes IS NOT NULL AS answered
    FROM graphql_pr_pages
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY repo_full_name)
), walked AS (
    SELECT repo_full_name, page_info FROM last_pages WHERE answered AND after_cursor IS NULL
    UNION
    SELECT p.repo_full_name, p.page_info
    FROM walked w
    JOIN last_pages p ON p.repo_full_name = w.repo_full_name AND p.after_cursor = w.page_info.end_cursor AND answered
), listed AS (
    SELECT
        repo_full_name, pr_number, review_count,
        CASE WHEN regexp_full_match(COLUMNS('^(created|merged)_at$'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(COLUMNS('^(created|merged)_at$'), '%Y-%m-%dT%H:%M:%SZ') END
    FROM graphql_pull_requests_flatten
), fetched AS (
    SELECT
        repo_full_name, pr_number, count(*) AS reviews,
        min(try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ'))
            FILTER (regexp_full_match(submitted_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')) AS first_at
    FROM graphql_reviews_flatten
    GROUP BY ALL
)
SELECT
    repo_full_name,
    count(pr_number) AS pr_count,
    count(merged_at) AS merged_count,
    count(merged_at) FILTER (reviews > 0 OR review_count > 0) AS reviewed_merged,
    avg(date_diff('second', created_at, merged_at) / 3600) FILTER (merged_at >= created_at) AS avg_cycle_hours,
    avg(date_diff('second', created_at, first_at) / 3600) FILTER (first_at >= created_at) AS avg_response_hours,
    repo_full_name IN (SELECT repo_full_name FROM walked WHERE NOT page_info.has_next_page) AS listing_complete
FROM (SELECT DISTINCT repo_full_name FROM last_pages)
LEFT JOIN listed USING (repo_full_name)
LEFT JOIN fetched USING (repo_full_name, pr_number)
GROUP BY repo_full_name
