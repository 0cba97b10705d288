"""Helpers for building small test inputs and comparing results. All records are synthetic."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mergemart.expected_results import build_expected_sql
from mergemart.sources.landing import RAW_PULL_REQUESTS, RAW_REVIEWS


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def pull_request(pos, number, seen="2024-06-01", **overrides):
    """Build a valid raw record for an open PR, with ``overrides`` applied."""
    record = {
        "ingest_pos": pos,
        "github_pr_id": 100 + number,
        "repo_full_name": "acme/app",
        "pr_number": number,
        "title": f"Change {number}",
        "state": "open",
        "author_login": "ada",
        "author_id": 1,
        "created_at": "2024-05-06T08:00:00Z",
        "commits": 1,
        "extracted_at": at(seen),
    }
    return record | overrides


def review(pos, review_id, number, seen="2024-06-01", **overrides):
    """Build a valid raw record for an approving review, with ``overrides`` applied."""
    record = {
        "ingest_pos": pos,
        "github_review_id": review_id,
        "repo_full_name": "acme/app",
        "pr_number": number,
        "reviewer_login": "bo",
        "reviewer_id": 2,
        "state": "APPROVED",
        "submitted_at": "2024-05-06T10:00:00Z",
        "body_length": 0,
        "extracted_at": at(seen),
    }
    return record | overrides


def create_dataframe(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts. Dicts may omit columns."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows))


def pull_requests(spark, *records):
    return create_dataframe(spark, RAW_PULL_REQUESTS.ddl, records)


def reviews(spark, *records):
    return create_dataframe(spark, RAW_REVIEWS.ddl, records)


def write_landing_file(landing, table, *records):
    """Write ``records`` to a new Parquet file in the landing directory for ``table``."""
    folder = Path(landing.path(table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table.ddl, records),
        folder / f"delivery-{len(list(folder.iterdir()))}.parquet",
    )


def values(data, *columns):
    """Collect ``columns`` (default: all) from a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )
    column_values = [
        map(_assume_utc, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*column_values, strict=True),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each landing table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def get_expected_result(folder, name):
    return connect_duckdb(folder).sql(build_expected_sql(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that ``actual`` matches the Arrow table ``expected`` on the expected columns, with float tolerance."""
    actual_rows = values(actual, *expected.column_names)
    expected_rows = values(expected)
    assert len(actual_rows) == len(expected_rows)
    pairs = zip(actual_rows, expected_rows, strict=True)
    assert [
        (left, right)
        for left, right in pairs
        if not all(map(_values_equal, left, right))
    ] == []


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def inspecting_writes(inspect):
    """Call ``inspect`` on each DataFrame before it is written to Parquet within this context."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        inspect(writer._df)
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


@contextmanager
def counting_shuffles(column=None):
    """Yield a list that records the row count of each shuffle in this context's writes.

    If ``column`` is given, only shuffles that include that column are recorded.
    """
    row_counts = []

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        if node.nodeName() == "Exchange" and (
            column is None or column in list(node.schema().fieldNames())
        ):
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        for index in range(node.children().size()):
            walk(node.children().apply(index))

    def record_shuffles(df):
        df.collect()
        walk(df._jdf.queryExecution().executedPlan())

    with inspecting_writes(record_shuffles):
        yield row_counts


@contextmanager
def counting_scans(spark):
    """Yield a Counter of rows scanned per stored table by writes and ``count()`` calls, populated on exit."""
    scans = []
    totals = Counter()
    dataframe_cls = type(spark.range(0))
    original_count = dataframe_cls.count

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            table = re.search(
                r"(\w+)/write_id=",
                node.relation().location().rootPaths().head().toString(),
            )
            scans.append(
                (
                    table[1] if table else "other",
                    node.metrics().apply("numOutputRows").value(),
                )
            )
        for index in range(node.children().size()):
            walk(node.children().apply(index))

    def record_scans(df):
        df = df.select("*")
        df.collect()
        walk(df._jdf.queryExecution().executedPlan())

    with inspecting_writes(record_scans), patch.object(
        dataframe_cls, "count", lambda df: record_scans(df) or original_count(df)
    ):
        yield totals
    for table, row_count in scans:
        totals[table] += row_count


def _to_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _assume_utc(cell):
    return (
        cell.replace(tzinfo=UTC)
        if isinstance(cell, datetime) and not cell.tzinfo
        else cell
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right
