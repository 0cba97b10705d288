-- Each merged PR's hours waiting for a review, in review and waiting to merge.
WITH phases AS (
    SELECT
        p.repo_full_name, p.pr_number, cycle_time_hours, created_at, merged_at,
        coalesce(min(submitted_at), merged_at) AS started_at,
        coalesce(max(submitted_at) FILTER (review_state = 'APPROVED'), merged_at) AS ended_at,
        count(*) FILTER (review_state = 'CHANGES_REQUESTED') AS change_requests
    FROM pr_clean p
    LEFT JOIN review_clean r
        ON r.repo_full_name = p.repo_full_name AND r.pr_number = p.pr_number
        AND submitted_at BETWEEN created_at AND merged_at AND (reviewer_id = author_id) IS NOT TRUE
    WHERE cycle_time_hours >= 0
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    repo_full_name, pr_number, cycle_time_hours,
    date_diff('second', created_at, started_at) / 3600 AS pickup_hours,
    date_diff('second', started_at, ended_at) / 3600 AS review_hours,
    date_diff('second', ended_at, merged_at) / 3600 AS merge_wait_hours,
    change_requests
FROM phases
