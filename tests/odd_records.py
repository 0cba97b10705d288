"""Synthetic edge-case records for every landing table, including deliberately corrupted text.

Values are sampled from small pools, so ties, duplicates, shared ids and records reassigned between PRs are common.
"""

import json
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at

REPOSITORIES = [
    ("quorvane", "odd"),
    ("quorvane", "Odd"),
    ("ALL", "a/b"),
    ("", "nameless"),
    ("größe", "x#1"),
]
REPO_FULL_NAMES = [f"{owner}/{repo}" for owner, repo in REPOSITORIES] + [
    "quorvane",
    "trailing/",
]
EXTRACTION_TIMESTAMPS = [
    "2024-06-01",
    "2024-12-31T23:59:59.999999",
    "2025-01-01",
    "2025-01-01T09:00",
    "2025-04-02T12:00",
]
LOGINS = [
    "ada",
    "Ada",
    "ada ",
    "",
    None,
    "bot[bot]",
    "x" * 256,
    *[f"user{number}" for number in range(12)],
]
USER_IDS = [None, -3, *range(1, 14)]
BRANCHES = ["main", "main", "a", "b", "c", "", None]
VALID_TIMESTAMPS = [
    "2019-12-31T23:59:59Z",
    "2020-01-01T00:00:00Z",
    "2024-01-02T00:00:00Z",
    "2024-02-29T23:59:59Z",
    "2024-12-03T12:00:00Z",
    "2024-12-29T12:00:00Z",
    "2024-12-30T12:00:00Z",
    "2024-12-30T13:00:18Z",
    "2024-12-31T12:00:01Z",
    "2025-01-02T12:00:00Z",
    "2025-04-01T12:00:00Z",
    "2025-04-01T12:00:01Z",
    "2030-12-31T23:59:59Z",
    "2031-01-01T00:00:00Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-02-03T24:00:00Z",
    "2025-02-03T04:05:06Z\n",
    "2025-02-03T04:05:06.5Z",
    "2025-01-02T13:59:59+02:00",
    "2025-2-3T4:5:6Z",
]
TIMESTAMPS = VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS
PR_STATES = ["open", "closed"] * 4 + ["merged", "OPEN", "closed ", None]
REVIEW_STATES = ["APPROVED", "CHANGES_REQUESTED"] * 3 + [
    "COMMENTED",
    "DISMISSED",
    "PENDING",
    "approved",
    None,
]
COUNTS = [None, 0, 1, 1, 9, 10, 99, 990, 2**31 - 1, -5]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html></html>",
    '{"id": 1',
    '{"id": 1} trailing',
]
PATTERNS = ["test_*.py", "tests/**/*.py", "**/c++/?.cc", "*.(x)", "[ab].py", None]
PATHS = [
    "test_a.py",
    "src/test_.py",
    "Test_a.py",
    "tests/a.py",
    "tests/x/y/a.py",
    "x/tests/a.py",
    "test_a/b.py",
]
PATHS += [
    "c++/é.cc",
    "lib/c++/ab.cc",
    "a.(x)",
    "[ab].py",
    "a.py",
    "a_test.py",
    "a_testxpy",
    "test_\n.py",
]


def write_with_edge_case_records(sample_dir, output_dir, seed=7):
    """Copy the sample tables to ``output_dir``, adding edge-case records to each."""
    for name, records in _EdgeCaseRecordGenerator(seed).tables().items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases[::2], sample, edge_cases[1::2]]),
            output_dir / f"{name}.parquet",
        )


class _EdgeCaseRecordGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        return {
            "raw_pull_requests": self.landed(self.pull_request, 500),
            "raw_reviews": self.landed(self.review, 900),
            "pr_payloads": self.landed(self.pr_payload, 200, delivered_twice=20),
            "pr_details": self.landed(self.detail, 200, delivered_twice=20),
            "review_payloads": self.landed(
                self.review_payload, 200, delivered_twice=20
            ),
            "graphql_pr_pages": self.landed(self.pr_page, 30, delivered_twice=5),
            "graphql_review_pages": self.landed(
                self.review_page, 90, delivered_twice=10
            ),
            "repo_metadata": self.landed(self.description, 24),
            "user_profiles": self.landed(self.profile, 40),
            "repo_tracking": [
                self.tracking_entry(10**6 + number) for number in range(14)
            ],
            "repo_files": [self.tree_entry() for _ in range(1200)],
        }

    def landed(self, make_record, count, delivered_twice=0):
        positions = self.random.sample(range(10**15, 10**15 + 10 * count), count)
        records = [
            make_record()
            | {"ingest_pos": pos, "extracted_at": at(self.pick(EXTRACTION_TIMESTAMPS))}
            for pos in positions
        ]
        return records + self.random.sample(records, delivered_twice)

    def draw(self, **pools):
        return {name: self.pick(pool) for name, pool in pools.items()}

    def asked_for(self):
        return dict(zip(("owner", "repo"), self.pick(REPOSITORIES), strict=True))

    def pull_request(self):
        number = self.random.randint(-1, 24)
        return self.draw(
            repo_full_name=REPO_FULL_NAMES,
            pr_number=[number],
            github_pr_id=[number] * 4 + [number + 1],
            title=["Fix", "", None, "two\nlines"] * 4 + ["🙂" * 1024, "é" * 1025],
            state=PR_STATES,
            draft=[True, False, None],
            author_login=LOGINS,
            author_id=USER_IDS,
            base_branch=BRANCHES,
            head_branch=BRANCHES,
            created_at=TIMESTAMPS,
            updated_at=TIMESTAMPS,
            merged_at=TIMESTAMPS + [None] * 40,
            closed_at=TIMESTAMPS + [None] * 80,
            **dict.fromkeys(
                [
                    "lines_added",
                    "lines_deleted",
                    "changed_files",
                    "commits",
                    "comments",
                ],
                COUNTS,
            ),
        )

    def review(self):
        return self.draw(
            github_review_id=range(600),
            repo_full_name=[*REPO_FULL_NAMES, "unknown/repository"],
            pr_number=range(-1, 27),
            reviewer_login=[*LOGINS, "only-reviews", "also-only-reviews"],
            reviewer_id=USER_IDS,
            state=REVIEW_STATES,
            submitted_at=TIMESTAMPS,
            body_length=[-1, 0, 1],
        )

    def payload(self, **pools):
        """Generate a JSON payload that is occasionally malformed. Any field may be missing, null or mistyped."""
        if self.random.random() < 0.1:
            return self.pick(MALFORMED_PAYLOADS)
        mistyped_values = [None, "7", "many", 7.5, 2**63, True, [], {}]
        fields = {
            name: value if self.random.random() < 0.9 else self.pick(mistyped_values)
            for name, value in self.draw(**pools).items()
            if self.random.random() < 0.95
        }
        return json.dumps(
            fields, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )

    def pr_payload(self):
        payload = self.payload(
            id=range(10),
            number=range(8),
            title=['Quote " and \\ and 🙂'],
            state=PR_STATES,
            draft=[True, False],
            user=[self.draw(login=LOGINS, id=USER_IDS)],
            base=[self.draw(ref=BRANCHES)],
            created_at=TIMESTAMPS,
            merged_at=TIMESTAMPS + [None] * 60,
            commits=COUNTS,
            Draft=[1],
        )
        return self.asked_for() | {"payload": payload}

    def review_payload(self):
        payload = self.payload(
            id=range(120),
            user=[self.draw(login=LOGINS, id=USER_IDS)],
            body=["", " ", "é🙂\n"],
            state=REVIEW_STATES,
            submitted_at=TIMESTAMPS,
        )
        return self.asked_for() | {
            "pr_number": self.random.randrange(9),
            "payload": payload,
        }

    def detail(self):
        return self.asked_for() | self.draw(
            pr_number=range(8), additions=COUNTS, deletions=COUNTS
        )

    def nodes(self, **pools):
        page_nodes = [
            self.pick([self.draw(**pools)] * 5 + [None])
            for _ in range(self.random.randrange(5))
        ]
        return self.asked_for() | {"nodes": self.pick([page_nodes] * 5 + [None])}

    def pr_page(self):
        return self.nodes(
            number=[None, *range(6)],
            state=["OPEN", "CLOSED", "MERGED", "merged", None],
            author=[{"login": "ada"}, {"login": None}, None],
            reviews=[
                {"total_count": 0},
                {"total_count": 2},
                {"total_count": None},
                None,
            ],
        )

    def review_page(self):
        page = self.nodes(author=[{"login": "bo"}, None], state=["APPROVED", None])
        return page | {"pr_number": self.random.randrange(7)}

    def description(self):
        return self.draw(
            github_repo_id=range(9),
            full_name=REPO_FULL_NAMES[1:],
            default_branch=BRANCHES,
            language=["Go", "", "unknown", None, None],
            is_private=[True, False, None],
            created_at=TIMESTAMPS,
            updated_at=TIMESTAMPS,
        )

    def profile(self):
        return self.draw(
            github_user_id=USER_IDS[1:-2],
            login=["ada", "Ada", "bo", "cy"],
            display_name=["Ada", "", None],
            avatar_url=["a.png", "b.png", None],
            user_type=["User", "Bot", "Organization", "bot", None],
        )

    def tracking_entry(self, entry_no):
        org, repo = self.pick(REPOSITORIES)
        return self.draw(
            entry_no=[entry_no],
            org=[org] * 6 + [None],
            repo=[repo],
            track_test_files=[True] * 8 + [False, None],
            test_file_patterns=[self.random.choices(PATTERNS, k=5)] * 6
            + [[], [None], None],
            default_branch=["main", "a", None],
        )

    def tree_entry(self):
        snapshot_date = self.pick(
            [date(2019, 12, 31), date(2024, 12, 30), date(2025, 1, 2), date(2025, 1, 3)]
        )
        return self.draw(
            repo_full_name=REPO_FULL_NAMES,
            snapshot_date=[snapshot_date],
            branch=["main", "main", "a"],
            path=PATHS,
            entry_type=(
                ["tree"]
                if snapshot_date.day == 3
                else ["blob"] * 4 + ["tree", "commit"]
            ),
            extracted_at=[
                at(snapshot_date.isoformat()) + timedelta(hours=hours)
                for hours in (2, 5, 5)
            ],
        )
