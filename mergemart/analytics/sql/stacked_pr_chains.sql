-- Stacked PRs, by walking up from each stack's root.
WITH RECURSIVE parents AS (
    SELECT c.repo_full_name, c.pr_number, max(p.pr_number) AS parent_number
    FROM current_pull_requests c
    LEFT JOIN current_pull_requests p
        ON p.repo_full_name = c.repo_full_name AND p.head_branch = c.base_branch AND p.pr_number < c.pr_number
    GROUP BY ALL
), walked AS (
    SELECT *, pr_number AS root_number, 0 AS depth FROM parents WHERE parent_number IS NULL
    UNION ALL
    SELECT p.*, w.root_number, w.depth + 1
    FROM walked w
    JOIN parents p ON p.repo_full_name = w.repo_full_name AND p.parent_number = w.pr_number
)
SELECT *, count(*) OVER (PARTITION BY repo_full_name, root_number) AS stack_size
FROM walked
QUALIFY stack_size > 1
