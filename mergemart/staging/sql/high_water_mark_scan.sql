-- Per repository, the records from 2025 on that were updated since the mark of the earlier ones.
WITH marked AS (
    SELECT
        repo_full_name, pr_number, updated_at,
        extracted_at >= '2025-01-01' AS is_new,
        max(updated_at) FILTER (extracted_at < '2025-01-01') OVER (PARTITION BY repo_full_name) AS old_mark
    FROM typed_pull_requests
), judged AS (
    SELECT *, is_new AND (updated_at IS NULL OR old_mark IS NULL OR updated_at > old_mark) AS is_selected FROM marked
)
SELECT
    repo_full_name,
    old_mark,
    max(updated_at) FILTER (is_selected OR NOT is_new) AS new_mark,
    count(*) FILTER (is_selected) AS selected_rows,
    count(*) FILTER (is_new AND NOT is_selected) AS skipped_rows,
    count(DISTINCT pr_number) FILTER (is_selected) AS changed_prs
FROM judged
GROUP BY ALL
