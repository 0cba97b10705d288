-- The loadable current PRs, one row per repository and id: opening data from the first, the rest from the last.
WITH loadable AS (
    SELECT * FROM screened_pull_requests SEMI JOIN current_pull_requests USING (ingest_pos) WHERE reason IS NULL
)
SELECT
    * EXCLUDE (pr_number, title, author_login, created_at, date_key),
    first_value(COLUMNS(['pr_number', 'title', 'author_login', 'created_at', 'date_key']))
        OVER (PARTITION BY repo_full_name, github_pr_id ORDER BY ingest_pos),
    pr_number AS last_number
FROM loadable
QUALIFY row_number() OVER (PARTITION BY repo_full_name, github_pr_id ORDER BY ingest_pos DESC) = 1
