"""Check a loaded warehouse against the constraints that Parquet files cannot enforce themselves."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from mergemart.cleaning.pull_requests import PULL_REQUEST_STATES
from mergemart.cleaning.reviews import REVIEW_STATES
from mergemart.operators.dedup import find_duplicate_keys
from mergemart.operators.rules import Rule, max_length, not_negative, required
from mergemart.quality.validation import ValidationError
from mergemart.sources.store import Store
from mergemart.sources.tables import Table
from mergemart.warehouse import tables
from mergemart.warehouse.merge_methods import MERGE_METHODS
from mergemart.warehouse.pull_request_facts import MAX_TITLE_LENGTH
from mergemart.warehouse.users import USER_TYPES


@dataclass(frozen=True)
class Constraints:
    """A table's constraints, in addition to the uniqueness of its natural and surrogate keys."""

    table: Table
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    not_negative: Sequence[str] = ()
    fractions: Sequence[str] = ()

    def unique_keys(self) -> list[tuple[str, ...]]:
        """Return every column combination that must be unique."""
        unique_columns = [
            name for name in (self.table.surrogate_key, *self.unique) if name
        ]
        return [self.table.key, *[(name,) for name in unique_columns]]

    def row_rules(self) -> list[Rule]:
        """Return the validation rules for the row-level constraints."""
        key_columns = [name for key in self.unique_keys() for name in key]
        return [
            *[
                required(f"not_null({name})", name)
                for name in dict.fromkeys([*key_columns, *self.not_null])
            ],
            *[
                Rule(f"allowed({name})", name, ~col(name).isin(*values))
                for name, values in self.allowed.items()
            ],
            *[
                max_length(f"max_length({name})", name, limit)
                for name, limit in self.max_lengths.items()
            ],
            *[
                not_negative(f"not_negative({name})", name)
                for name in self.not_negative
            ],
            *[
                Rule(f"fraction({name})", name, ~col(name).between(0, 1))
                for name in self.fractions
            ],
        ]


STAR_CONSTRAINTS = (
    Constraints(tables.DIM_DATE, unique=["full_date"]),
    Constraints(
        tables.DIM_REPOSITORIES,
        unique=["github_repo_id"],
        not_null=["org_name", "repo_name", "default_branch", "is_private"],
        max_lengths={
            "full_name": 512,
            "org_name": 255,
            "repo_name": 255,
            "default_branch": 100,
            "language": 100,
        },
    ),
    Constraints(
        tables.DIM_USERS,
        unique=["login"],
        not_null=["user_type", "first_seen_at", "updated_at"],
        allowed={"user_type": USER_TYPES},
        max_lengths={"login": 255, "display_name": 255, "avatar_url": 1024},
    ),
    Constraints(
        tables.FACT_PULL_REQUESTS,
        not_null=[
            "date_key",
            "pr_number",
            "state",
            "created_at",
            "comments_count",
            "is_reviewed",
        ],
        foreign_keys={
            "repo_key": tables.DIM_REPOSITORIES,
            "author_key": tables.DIM_USERS,
            "date_key": tables.DIM_DATE,
        },
        allowed={"state": PULL_REQUEST_STATES, "merge_method": MERGE_METHODS},
        max_lengths={"title": MAX_TITLE_LENGTH},
        not_negative=["cycle_time_hours"],
    ),
    Constraints(
        tables.FACT_REVIEWS,
        not_null=[
            "pr_key",
            "date_key",
            "review_state",
            "submitted_at",
            "comments_count",
            "is_first_review",
        ],
        foreign_keys={
            "pr_key": tables.FACT_PULL_REQUESTS,
            "reviewer_key": tables.DIM_USERS,
            "date_key": tables.DIM_DATE,
        },
        allowed={"review_state": REVIEW_STATES},
        not_negative=["response_time_hours"],
    ),
    Constraints(
        tables.FACT_DAILY_REPO_METRICS,
        not_null=[
            *tables.ACTIVITY_MEASURES,
            "test_file_count",
            "production_file_count",
        ],
        foreign_keys={"repo_key": tables.DIM_REPOSITORIES, "date_key": tables.DIM_DATE},
        fractions=["test_coverage_ratio"],
    ),
)


def count_constraint_violations(
    store: Store, constraints: Sequence[Constraints] = STAR_CONSTRAINTS
) -> DataFrame:
    """Return one row per table and ``constraint_name``, with the number of ``violating_rows``."""
    counts = [
        df.select(lit(spec.table.name).alias("table_name"), "*")
        for spec in constraints
        for df in _count_table_violations(store, spec)
    ]
    return reduce(lambda left, right: left.union(right), counts)


def enforce_constraints(
    store: Store, constraints: Sequence[Constraints] = STAR_CONSTRAINTS
) -> None:
    """Raise ``ValidationError`` for the first table that violates a constraint, rolling back any open transaction."""
    violations = (
        count_constraint_violations(store, constraints)
        .filter("violating_rows > 0")
        .collect()
    )
    for spec in constraints:
        failures = {
            row.constraint_name: row.violating_rows
            for row in violations
            if row.table_name == spec.table.name
        }
        if failures:
            raise ValidationError(spec.table, failures)


def _count_table_violations(store: Store, spec: Constraints) -> list[DataFrame]:
    df = store.read(spec.table)
    rule_counts = df.agg(
        *[count_if(rule.broken).alias(rule.name) for rule in spec.row_rules()]
    )

    key_violations = {
        f"unique({', '.join(key)})": find_duplicate_keys(df, key)
        for key in spec.unique_keys()
    }
    for name, target in spec.foreign_keys.items():
        target_keys = store.read(target).select(
            col(target.surrogate_key or target.key[0]).alias("_target")
        )
        reference_counts = df.dropna(subset=name).groupBy(name).count()
        joined = reference_counts.join(target_keys, col(name) == col("_target"), "left")
        key_violations[f"foreign_key({name})"] = joined.filter(isnull("_target"))

    total = coalesce(F.sum("count"), lit(0))
    return [
        rule_counts.unpivot([], None, "constraint_name", "violating_rows"),
        *[
            violations.agg(lit(name), total)
            for name, violations in key_violations.items()
        ],
    ]
