-- The last entry of each configured repository, with defaults filled in.
SELECT
    org || '/' || repo AS repo_full_name,
    coalesce(track_test_files, false) AS track_test_files,
    coalesce(default_branch, 'main') AS default_branch,
    coalesce(
        nullif(
            list_filter(test_file_patterns, lambda p, i: p IS NOT NULL AND list_position(test_file_patterns, p) = i),
            []
        ),
        ['test_*.py', '*_test.py', 'spec_*.py', '*_spec.py']
    ) AS patterns
FROM repo_tracking
WHERE org IS NOT NULL AND repo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_full_name ORDER BY entry_no DESC) = 1
