"""Landing zone table definitions, and readers that apply their declared schemas.

``extracted_at`` is the timestamp of the run that fetched a row and ``ingest_pos`` is its position in
ingestion order. Timestamps from the source API are kept as unparsed strings.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mergemart.sources.filesystem import Folder
from mergemart.sources.tables import Table

PULL_REQUEST_NATURAL_KEY = ("repo_full_name", "pr_number")
REVIEW_NATURAL_KEY = ("github_review_id",)

RAW_PULL_REQUESTS = Table(
    "raw_pull_requests",
    """ingest_pos bigint, github_pr_id bigint, repo_full_name string, pr_number bigint,
    title string, state string, draft boolean, author_login string, author_id bigint,
    base_branch string, head_branch string, merge_commit_sha string,
    created_at string, updated_at string, merged_at string, closed_at string,
    lines_added bigint, lines_deleted bigint, changed_files bigint,
    commits bigint, comments bigint, review_comments bigint,
    run_id string, extracted_at timestamp""",
    key=PULL_REQUEST_NATURAL_KEY,
)
RAW_REVIEWS = Table(
    "raw_reviews",
    """ingest_pos bigint, github_review_id bigint, pr_number bigint, repo_full_name string,
    reviewer_login string, reviewer_id bigint, state string, submitted_at string,
    commit_id string, html_url string, body_length bigint, run_id string, extracted_at timestamp""",
    key=REVIEW_NATURAL_KEY,
)
PR_PAYLOADS = Table(
    "pr_payloads",
    "ingest_pos bigint, owner string, repo string, payload string, extracted_at timestamp",
)
PR_DETAILS = Table(
    "pr_details",
    """ingest_pos bigint, owner string, repo string, pr_number bigint, additions bigint,
    deletions bigint, changed_files bigint, merge_commit_sha string, extracted_at timestamp""",
)
REVIEW_PAYLOADS = Table(
    "review_payloads",
    """ingest_pos bigint, owner string, repo string, pr_number bigint, payload string,
    extracted_at timestamp""",
)
GRAPHQL_PR_PAGES = Table(
    "graphql_pr_pages",
    """ingest_pos bigint, owner string, repo string, after_cursor string,
    page_info struct<has_next_page: boolean, end_cursor: string>,
    nodes array<struct<
        number: bigint, title: string, state: string,
        created_at: string, merged_at: string, closed_at: string,
        author: struct<login: string>, base_ref_name: string, reviews: struct<total_count: int>>>,
    extracted_at timestamp""",
)
GRAPHQL_REVIEW_PAGES = Table(
    "graphql_review_pages",
    """ingest_pos bigint, owner string, repo string, pr_number bigint, after_cursor string,
    page_info struct<has_next_page: boolean, end_cursor: string>,
    nodes array<struct<author: struct<login: string>, state: string, submitted_at: string>>,
    extracted_at timestamp""",
)
REPO_METADATA = Table(
    "repo_metadata",
    """ingest_pos bigint, github_repo_id bigint, full_name string, default_branch string,
    language string, is_private boolean, created_at string, updated_at string,
    extracted_at timestamp""",
)
USER_PROFILES = Table(
    "user_profiles",
    """ingest_pos bigint, github_user_id bigint, login string, display_name string,
    avatar_url string, user_type string, extracted_at timestamp""",
)
REPO_TRACKING = Table(
    "repo_tracking",
    """entry_no bigint, org string, repo string, track_test_files boolean,
    test_file_patterns array<string>, default_branch string""",
)
REPO_FILES = Table(
    "repo_files",
    """repo_full_name string, snapshot_date date, branch string, path string, entry_type string,
    size_bytes bigint, extracted_at timestamp""",
)


@dataclass(frozen=True)
class Landing:
    """A folder that stores each landing table as a file or folder named ``<table>.<file_format>``.

    ``file_format`` is ``parquet``, ``orc`` or ``json`` (one record per line).
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def path(self, table: Table) -> str:
        """Return the path to the table's data."""
        return f"{str(self.folder).rstrip('/')}/{table.name}.{self.file_format}"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, so that empty or all-null columns keep their types."""
        return (
            self.spark.read.schema(table.ddl)
            .format(self.file_format)
            .load(self.path(table))
        )

    def read_checked(self, table: Table) -> DataFrame:
        """Like ``read``, but raise ``SchemaError`` on missing columns or type mismatches. JSON is not checked."""
        if self.file_format != "json":
            table.check(self.spark.read.format(self.file_format).load(self.path(table)))
        return self.read(table)

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a stream of newly landed files."""
        reader = self.spark.readStream.schema(table.ddl).format(self.file_format)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        folder, _, name = self.path(table).rpartition("/")
        # File streams require a directory or a glob, so pass a single file as a glob that matches only that file.
        return reader.load(
            f"{folder}/{{{name}}}"
            if Folder(self.spark, folder).is_file(name)
            else self.path(table)
        )

    def pull_requests(self) -> DataFrame:
        """Read the raw PR records."""
        return self.read(RAW_PULL_REQUESTS)

    def reviews(self) -> DataFrame:
        """Read the raw review records."""
        return self.read(RAW_REVIEWS)
