"""Pseudonymise PII with keyed surrogates, keeping texts natural and preserving referential integrity.

Within one call, an entity maps to the same surrogate regardless of formatting, surrogates are unique per entity,
and none collides with a real entity in the corpus. Given names and dates of birth have too few values for the last
rule: names are permuted among listed names of the same script and gender, and dates within their year to preserve ages.

Only rows with mentions are shuffled. These rows and the mapping from real values to surrogates are written to the
shared checkpoint directory, which therefore needs the same protection as the input.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    every,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    size,
    struct,
    transform,
    unhex,
)

from mergemart.llm.batches import as_strings, map_texts, unique_column_name
from mergemart.llm.pii_entities import PiiDetector, make_surrogate, match_format
from mergemart.operators.joins import lookup_join
from mergemart.session import materialize

SPANS_COLUMN = "pii_spans"

_ATTEMPTS_PER_PASS = 4
# Arrow recompiles its regexes for every slice.
_SLICE_BYTES = 8 << 20
_ENTITY_KEYS = ["kind", "value"]
_PERMUTED_KINDS = ["given_name", "birth_date"]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_SPANS_DDL = "array<struct<start int, end int, kind string>>"


def find_mentions(text: Column | str) -> Column:
    """Return ``(start, end, kind, value)`` for each PII mention, or an empty array for null or empty text.

    The kinds are email, phone, card, iban, national_id, ipv4, ipv6, secret, address, birth_date, given_name and
    family_name.
    """

    def detect_mentions(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detector = PiiDetector()
        return (
            pa.array(detector.mentions_in_batch(texts), _MENTIONS_TYPE)
            for texts in slices
        )

    return map_texts(
        text,
        detect_mentions,
        "array<struct<start int, end int, kind string, value string>>",
        _SLICE_BYTES,
    )


def replace_pii(
    docs: DataFrame, secret: bytes, text: str = "text", spans: str = SPANS_COLUMN
) -> DataFrame:
    """Replace PII in the ``text`` column and add a ``spans`` column with each surrogate's offsets and kind.

    All rows are preserved, including duplicates, and no key column is required. Texts without mentions, including
    null and empty ones, are unchanged and have no spans. An existing ``spans`` column is overwritten.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    mentions, digest, surrogates = (
        unique_column_name(docs, name) for name in ("mentions", "digest", "surrogates")
    )
    scanned = docs.withColumn(mentions, find_mentions(text))
    clean_docs = (
        scanned.filter(size(mentions) == 0)
        .drop(mentions)
        .withColumn(spans, array().cast(_SPANS_DDL))
    )
    pii_docs = materialize(
        scanned.filter(size(mentions) > 0).withColumn(digest, unhex(sha2(text, 256)))
    )

    entities = array_distinct(
        transform(mentions, lambda mention: mention.dropFields("start", "end"))
    )
    text_entities = pii_docs.select(
        col(digest).alias("digest"), inline(entities)
    ).distinct()
    surrogate_map = assign_surrogates(pii_docs.select(inline(entities)), secret)
    by_digest = lookup_join(
        text_entities, surrogate_map, _ENTITY_KEYS, "inner"
    ).groupBy(col("digest").alias(digest))
    text_surrogates = by_digest.agg(
        collect_list(struct(*_ENTITY_KEYS, "surrogate")).alias(surrogates)
    )
    with_surrogates = lookup_join(pii_docs, text_surrogates, [digest])

    rewrite_udf = arrow_udf(
        _rewrite_batch, f"text string, spans {_SPANS_DDL}"
    ).asNondeterministic()
    rewritten = with_surrogates.withColumn(
        mentions, rewrite_udf(text, mentions, surrogates)
    )
    pseudonymised = rewritten.withColumns(
        {text: col(mentions)["text"], spans: col(mentions)["spans"]}
    )
    return clean_docs.unionByName(pseudonymised.drop(mentions, digest, surrogates))


def assign_surrogates(entities: DataFrame, secret: bytes) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``(kind, value)``.

    Each pass generates a few candidates per pending entity and rejects those matching a real value or an assigned
    surrogate. Collisions are resolved by earliest attempt, then lowest value. Unassigned entities are retried.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([make_surrogate(secret, *row) for row in rows], pa.string())

    candidate = generate_candidates("kind", "value", "attempt")
    pending = materialize(entities.select(*_ENTITY_KEYS).distinct())
    reserved = pending.filter(~col("kind").isin(_PERMUTED_KINDS)).select(
        "kind", col("value").alias("surrogate")
    )
    assignments = []
    while not assignments or not pending.isEmpty():
        offset = len(assignments) * _ATTEMPTS_PER_PASS
        attempts = pending.withColumn(
            "attempt", explode(lit(list(range(offset, offset + _ATTEMPTS_PER_PASS))))
        )
        candidates = attempts.select(
            "kind",
            candidate.alias("surrogate"),
            struct("attempt", "value").alias("claim"),
        )
        grouped = candidates.unionByName(reserved, allowMissingColumns=True).groupBy(
            "kind", "surrogate"
        )
        accepted = grouped.agg(
            F.min("claim").alias("claim"), every(isnotnull("claim")).alias("free")
        ).filter("free")
        options = accepted.select("kind", "surrogate", "claim.*").unionByName(
            pending, allowMissingColumns=True
        )
        result = materialize(
            options.groupBy(*_ENTITY_KEYS).agg(
                min_by("surrogate", "attempt").alias("surrogate")
            )
        )
        assignments.append(result.filter(isnotnull("surrogate")))
        reserved = reserved.unionByName(assignments[-1].drop("value"))
        pending = result.filter(isnull("surrogate")).drop("surrogate")
    return reduce(DataFrame.unionByName, assignments)


def _rewrite_batch(
    texts: pa.Array, mentions: pa.Array, surrogates: pa.Array
) -> pa.Array:
    rows = zip(as_strings(texts), mentions, surrogates)
    rewritten = (
        _rewrite_text(text, matches.as_py(), mapping.as_py())
        for text, matches, mapping in rows
    )
    return pa.array(
        rewritten,
        pa.struct(
            [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
        ),
    )


def _rewrite_text(
    text: str, mentions: list[dict], surrogates: list[dict]
) -> tuple[str, list[tuple]]:
    surrogate_map = {
        (entry["kind"], entry["value"]): entry["surrogate"] for entry in surrogates
    }
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in map(dict.values, mentions):
        surrogate = match_format(text[start:end], kind, surrogate_map[kind, value])
        parts += [text[cursor:start], surrogate]
        spans.append((start + shift, start + shift + len(surrogate), kind))
        cursor = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
