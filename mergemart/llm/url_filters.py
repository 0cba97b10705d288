"""Allow or block URLs by host and path rules, using a sort-merge range join.

The join key is the host's labels in reverse, each followed by a dot: ``blog.example.net`` is ``net.example.blog.``.
A host and its subdomains form the interval of keys with that prefix, and any two such intervals are nested or
disjoint. URLs and rules are sorted together, and a sweep-line pass tracks the open intervals on a stack.

The key space is range-partitioned at sampled URLs. Salting spreads a skewed host over many ranges, and each rule
is replicated to every range its interval overlaps. Rules are never broadcast: a task only holds the rules for the
current host and its parent domains.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
)
from pyspark.sql.types import StructType

from mergemart.llm.batches import as_bytes, unique_column_name
from mergemart.llm.sampling import bounded_sample, hash_uniform

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 20_000


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``) and the path.

    Both are empty strings if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    return _ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    key_col: str = "page_id",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path concatenated) and its ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's. The longest rule takes precedence, then the longer host, then ``block``. If no rule
    matches, as for a null URL, ``rule`` is null and the verdict is ``default``.

    A rule with a null path matches any path. Rules with no host, or with a verdict other than ``allow`` or ``block``,
    are ignored. All pages are preserved, including duplicates; ``key_col`` is only used to salt identical URLs.
    Existing columns with the four output names are overwritten. All other columns are shuffled, so prune them first.
    """
    host, path = parse_host_and_path(url_col)
    event_col = unique_column_name(pages, "event")
    range_col = unique_column_name(pages, "part")
    salt = hash_uniform(key_col, url_col)
    bounds = _sample_range_bounds(
        pages.select(_reversed_host_key(host).alias("key"), salt.alias("salt"))
    )
    range_id_udf = arrow_udf(
        lambda keys, salts: _assign_range_ids(keys, salts, bounds), "int"
    )

    page_events = pages.withColumns(
        {
            event_col: _build_sweep_event(host, path, lit(None)),
            range_col: range_id_udf(_reversed_host_key(host), salt),
        }
    )
    page_events = page_events.drop("rule", "verdict").withColumns(
        {"host": host, "path": path}
    )
    rule_event = _build_sweep_event(
        _ascii_lower(col("host")), coalesce("path", lit("")), col("verdict")
    )
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(rule_event.alias("event"))
    # Salts are in [0, 1) and no key contains the byte 0xFF, so these sentinels bound the rule's interval.
    first_range = range_id_udf("event.key", lit(-1.0))
    last_range = range_id_udf(concat("event.key", lit(b"\xff")), lit(-1.0))
    rule_ranges = valid_rules.select(
        "event", sequence(first_range, last_range).alias("parts")
    )
    replicated_rules = rule_ranges.select(
        col("event").alias(event_col), explode("parts").alias(range_col)
    )

    events = page_events.unionByName(
        replicated_rules, allowMissingColumns=True
    ).repartition(range_col)
    sorted_events = events.sortWithinPartitions(
        range_col, col(event_col)["key"], isnull(col(event_col)["verdict"])
    )
    schema = StructType(
        [
            *sorted_events.drop(event_col, range_col).schema,
            *StructType.fromDDL("rule string, verdict string"),
        ]
    )
    return sorted_events.mapInArrow(
        partial(_sweep, event=event_col, part=range_col, default=default), schema
    )


@dataclass
class _HostRules:
    """The rules for a single host, active while the sweep is inside its key interval."""

    key: bytes
    verdicts: dict[bytes, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: bytes, verdict: str) -> None:
        self.verdicts[path] = BLOCK if self.verdicts.get(path) == BLOCK else verdict
        self.path_lengths.add(len(path))

    def longest_fit(self, path: bytes) -> tuple[str, str] | None:
        """Return the rule name and verdict of the longest prefix match for ``path``, or None if nothing matches."""
        matches = [
            path[:length]
            for length in self.path_lengths
            if path[:length] in self.verdicts
        ]
        if not matches:
            return None
        host = b".".join(reversed(self.key[:-1].split(b".")))
        return (host + max(matches)).decode(errors="replace"), self.verdicts[
            max(matches)
        ]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _build_sweep_event(host: Column, path: Column, verdict: Column) -> Column:
    """Build the sweep event struct for a rule or URL. URL events have a null verdict."""
    return struct(
        _reversed_host_key(host).alias("key"),
        path.alias("path"),
        verdict.cast("string").alias("verdict"),
    )


def _sample_range_bounds(keys: DataFrame) -> list[tuple[bytes, float]]:
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * _RANGES_PER_PARTITION, _MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    sample = bounded_sample(keys, sample_size, hash_uniform("salt")).collect()
    return sorted((bytes(row.key), row.salt) for row in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _assign_range_ids(
    keys: pa.Array, salts: pa.Array, bounds: Sequence[tuple[bytes, float]]
) -> pa.Array:
    return pa.array(
        [
            bisect_right(bounds, point)
            for point in zip(as_bytes(keys), salts.to_pylist())
        ],
        pa.int32(),
    )


def _sweep(
    batches: Iterator[pa.RecordBatch], event: str, part: str, default: str
) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        keys, paths, verdicts = batch[event].flatten()
        decisions = []
        for key, path, verdict in zip(
            as_bytes(keys), as_bytes(paths), verdicts.to_pylist()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = filter(
                    None, (rules.longest_fit(path) for rules in reversed(stack))
                )
                decisions.append(
                    max(
                        matches,
                        key=lambda match: len(match[0]),
                        default=(None, default),
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key))
            stack[-1].add(path, verdict)
        pages = batch.filter(verdicts.is_null()).drop_columns([event, part])
        pages = pages.append_column(
            "rule", pa.array([rule for rule, _ in decisions], pa.string())
        )
        yield pages.append_column(
            "verdict", pa.array([verdict for _, verdict in decisions], pa.string())
        )
