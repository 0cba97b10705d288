"""Graph analytics on author-reviewer relationships and stacked pull requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from mergemart.operators.graphs import connected_components, page_rank, find_roots
from mergemart.operators.joins import lookup_join, as_of_self_join
from mergemart.session import materialize
from mergemart.sources.landing import PULL_REQUEST_NATURAL_KEY
from mergemart.warehouse.users import bot_ids


def get_peer_reviews(pull_requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per PR and non-null ``reviewer_id``, excluding self-reviews."""
    pr_reviewers = (
        reviews.dropna(subset="reviewer_id")
        .select(*PULL_REQUEST_NATURAL_KEY, "reviewer_id")
        .distinct()
    )
    joined = lookup_join(pr_reviewers, pull_requests, PULL_REQUEST_NATURAL_KEY, "inner")
    return joined.filter(~col("reviewer_id").eqNullSafe(col("author_id")))


def find_review_communities(
    pull_requests: DataFrame, reviews: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each user's connected component, component size and degree in the review graph.

    Bots are excluded because they review everywhere and would merge all components into one.
    """
    endpoint_cols = ("author_id", "reviewer_id")
    edges = (
        get_peer_reviews(pull_requests.dropna(subset="author_id"), reviews)
        .select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .distinct()
    )
    for endpoint in edges.columns:
        edges = lookup_join(edges, bot_ids(profiles, endpoint), [endpoint], "anti")
    edges = materialize(edges)

    components = connected_components(edges).toDF("user_id", "component_id")
    component_sizes = components.groupBy("component_id").agg(
        count("*").alias("component_size")
    )
    endpoints = edges.select(explode(array("high", "low")).alias("user_id"))
    degrees = endpoints.groupBy("user_id").agg(count("*").alias("partner_count"))
    user_stats = lookup_join(components, component_sizes, ["component_id"]).join(
        degrees, "user_id"
    )
    return user_stats.select(
        "user_id", "component_id", "component_size", "partner_count"
    )


def compute_reviewer_pagerank(
    pull_requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each user's PageRank, with edges directed from PR authors to their reviewers."""
    edges = materialize(
        get_peer_reviews(pull_requests.dropna(subset="author_id"), reviews)
        .groupBy(col("author_id").alias("source"), col("reviewer_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    reviewed_pr_counts = edges.groupBy(col("target").alias("user_id")).agg(
        F.sum("weight").alias("reviewed_prs")
    )
    scores = (
        page_rank(edges)
        .withColumnRenamed("node", "user_id")
        .join(reviewed_pr_counts, "user_id", "left")
    )
    return scores.fillna({"reviewed_prs": 0}).select("user_id", "reviewed_prs", "score")


def find_pull_request_stacks(pull_requests: DataFrame) -> DataFrame:
    """Return every PR in a stack with its parent, root, depth and stack size.

    A PR's parent is the latest earlier PR in the same repository whose head branch matches its base branch.
    """
    repo_col = "repo_full_name"
    parents = as_of_self_join(
        pull_requests,
        [repo_col],
        "pr_number",
        wants="base_branch",
        offers="head_branch",
    )
    descendants = find_roots(parents.toDF(repo_col, "node", "parent"), [repo_col])
    stack_sizes = descendants.groupBy(repo_col, "root").agg(
        (count("*") + 1).alias("stack_size")
    )
    roots = stack_sizes.withColumns({"node": col("root"), "depth": lit(0)})
    stacked_prs = lookup_join(descendants, stack_sizes, [repo_col, "root"]).unionByName(
        roots, allowMissingColumns=True
    )
    return stacked_prs.select(
        repo_col, "node", "parent", "root", "depth", "stack_size"
    ).withColumnsRenamed(
        {"node": "pr_number", "parent": "parent_number", "root": "root_number"}
    )
