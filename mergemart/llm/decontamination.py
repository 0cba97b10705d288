"""Detect benchmark contamination in training text, including edited or partly reworded items.

1. Count word frequencies across the corpus. An n-gram is rare if its unigram probability is low. Its observed
   count would be misleading, since an item that leaked a thousand times makes its n-grams look common.
2. Mask caller-supplied instructions in the items. All other words are scored, however many items share
   them, because frequency cannot distinguish an instruction from a reading passage.
3. At each position in an item, select the shortest rare n-gram as a seed, falling back to the longest allowed.
   This finds any run of ``MAX_SEED_WORDS`` non-instruction words, as well as two consecutive rare words.
4. Join corpus passages to items on those seeds. A fixed-size Bloom filter drops passages without seeds
   before the shuffle; the benchmark itself is never broadcast.
5. Score each pair by Smith-Waterman alignment on the item's non-instruction words. Segments shared by several
   items are deduplicated by digest and aligned once, and the matches are joined back to every item.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bit_xor,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from mergemart.llm.alignment import MATCH_SCORE, align
from mergemart.llm.batches import (
    as_strings,
    compute_histogram,
    identity,
    map_texts,
    find_run_bounds,
    iter_slices,
    unique_column_name,
)
from mergemart.llm.characters import extend_ngrams, hash_words
from mergemart.operators.joins import lookup_join
from mergemart.session import materialize

MAX_SEED_WORDS = 5

# Longer items are aligned in segments of this many words, with 50% overlap.
_SEGMENT_WORDS = 64
# A passage is a document chunk containing seeds, plus margins to cover the rest of an edited segment.
_PASSAGE_WORDS = 128
_MARGIN_WORDS = 96
_WORD_HASH_BUCKETS = 1 << 18
_BLOOM_ADDRESS_BITS = 18
_ALIGNMENT_BATCH_SIZE = 256
_SEGMENTS_PER_BLOCK = 256

_PASSAGE_TYPE = pa.struct(
    [("start", pa.int32()), ("words", pa.binary()), ("seeds", pa.list_(pa.int64()))]
)
_PASSAGES_DDL = "array<struct<start int, words binary, seeds array<long>>>"
_SEGMENT_TYPE = pa.struct(
    [
        ("pattern", pa.binary()),
        ("own", pa.binary()),
        ("full_points", pa.int32()),
        _PASSAGE_TYPE["seeds"],
    ]
)
_SEGMENTS_DDL = (
    "array<struct<pattern binary, own binary, full_points int, seeds array<long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_score: float = 0.5,
    enough_words: int = 13,
    seed_rate: float = 1e-7,
    instructions: str | Sequence[str] = (),
) -> DataFrame:
    """Return one row per document-item match: the key, ``item_id``, ``score``, ``word_start`` and ``word_end``.

    ``score`` is the best alignment score as a fraction of an exact copy's score. A pair is reported if it reaches
    ``min_score`` or scores the equivalent of ``enough_words`` matching words, but never below the equivalent
    of ``MAX_SEED_WORDS``. Case and punctuation are ignored. ``seed_rate`` is the per-position probability
    below which an n-gram is considered rare.

    Exact occurrences of ``instructions`` in an item are masked: they cannot flag a text, and a copy scores the
    same with or without them. An item with fewer than ``MAX_SEED_WORDS`` other words is scored on all its words.
    All other text is scored for every item that contains it, however many items share it.

    Null and empty texts match nothing. Rows that share a key, including null, are treated as one document or item.
    Ties go to the earliest position. Other columns are ignored.
    """
    word_counts = compute_histogram(
        docs,
        text,
        lambda texts: hash_words(as_strings(texts))[0] % _WORD_HASH_BUCKETS,
        _WORD_HASH_BUCKETS,
    )
    log_probs = np.log(
        (word_counts + 1) / (word_counts.sum() + _WORD_HASH_BUCKETS)
    ).astype(np.float32)
    items = benchmark.select(
        col(item_key).alias("item_id"), col(item_text).cast("string").alias("text")
    )
    instructions = (
        [instructions] if isinstance(instructions, str) else list(instructions)
    )
    items = materialize(_segment_items(items, instructions, log_probs, seed_rate))
    segments = items.select("segment", "pattern", "own", "full_points").distinct()
    seeds = items.select("segment", explode("seeds").alias("seed")).distinct()

    passages_col = map_texts(
        text,
        partial(_extract_candidate_passages, bloom=_build_bloom_filter(items)),
        _PASSAGES_DDL,
    )
    doc_passages = docs.select(col(key).alias("id"), inline(passages_col))
    doc_passages = materialize(doc_passages.withColumn("passage", _digest("words")))
    # Deduplicate passages so that each is joined and aligned only once.
    passages = doc_passages.select("passage", "words").distinct()
    hits = doc_passages.select("passage", explode("seeds").alias("seed")).distinct()
    pairs = lookup_join(
        lookup_join(_find_candidate_pairs(hits, seeds), segments, ["segment"], "inner"),
        passages,
        ["passage"],
        "inner",
    )

    align_udf = arrow_udf(
        _align_pairs, "points int, first int, last int"
    ).asNondeterministic()
    aligned = pairs.select(
        "passage",
        "segment",
        "full_points",
        align_udf("pattern", "own", "words").alias("best"),
    )
    min_points = least(col("full_points") * min_score, lit(enough_words * MATCH_SCORE))
    matches = aligned.filter(
        col("best.points") >= greatest(min_points, lit(MAX_SEED_WORDS * MATCH_SCORE))
    )

    item_matches = lookup_join(
        matches, items.select("segment", "item_id"), ["segment"], "inner"
    )
    doc_matches = lookup_join(
        doc_passages.select("id", "passage", "start"),
        item_matches,
        ["passage"],
        "inner",
    )
    scored_span = struct(
        (col("best.points") / col("full_points")).alias("score"),
        (col("start") + col("best.first")).alias("word_start"),
        (col("start") + col("best.last")).alias("word_end"),
    )
    best_match = min_by(
        scored_span,
        struct(
            -scored_span["score"], scored_span["word_start"], scored_span["word_end"]
        ),
    )
    return (
        doc_matches.groupBy("id", "item_id")
        .agg(best_match.alias("best"))
        .select(col("id").alias(key), "item_id", "best.*")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options
) -> DataFrame:
    """Return the key, ``contaminated``, ``n_items`` and best ``find_contamination`` match for each row of ``docs``.

    Ties go to the lowest item ID. A clean document has ``score`` 0 and a null item and position.
    """
    matches = find_contamination(docs, benchmark, key, **options)
    best_match = min_by(
        struct("item_id", "score", "word_start", "word_end"),
        struct(-col("score"), "item_id"),
    )
    join_key = identity(col(key)).alias("document")
    match_summary = matches.groupBy(join_key).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    flagged = lookup_join(
        docs.select(col(key).alias("id"), join_key), match_summary, ["document"]
    )
    columns = [
        col("id").alias(key),
        isnotnull("best").alias("contaminated"),
        "n_items",
        "best.*",
    ]
    return flagged.select(columns).fillna(0, ["n_items", "score"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, unchanged. Rows that share a key are checked independently."""
    row_key = unique_column_name(docs, "row")
    keyed_docs = docs.withColumn(row_key, identity(col(key), xxhash64(text)))
    # Materialising the keys gives Spark their size, so it can broadcast a small set and avoid shuffling the texts.
    contaminated_keys = materialize(
        find_contamination(keyed_docs, benchmark, row_key, text, **options).select(
            row_key
        )
    )
    return keyed_docs.join(contaminated_keys, row_key, "left_anti").drop(row_key)


def _digest(column: Column | str) -> Column:
    return unhex(sha2(column, 224))


def _iter_ngram_hashes(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each allowed seed length with the hashes of all n-grams of that length."""
    hashes = words
    for length in range(2, MAX_SEED_WORDS + 1):
        hashes = extend_ngrams(hashes, words)
        yield length, hashes


def _iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    for text_slice in iter_slices(texts):
        words, bounds = hash_words(as_strings(text_slice))
        yield from (words[start:end] for start, end in pairwise(bounds))


def _find_candidate_pairs(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct passage-segment pairs that share a seed.

    Seeds from shared text have the same ``holders``, a digest of their segment set, so a passage is joined to
    that set once rather than once per seed. The join key is salted with ``block`` to split large sets.
    """
    digest = struct(
        *[
            bit_xor(xxhash64(lit(half), "segment")).alias(half)
            for half in ("low", "high")
        ]
    )
    num_blocks = ceil(count("*") / _SEGMENTS_PER_BLOCK)
    segment_sets = seeds.groupBy("seed").agg(
        digest.alias("holders"), num_blocks.alias("blocks")
    )
    salt = pmod(xxhash64("segment"), col("blocks")).alias("block")
    salted_segments = (
        lookup_join(seeds, segment_sets, ["seed"], "inner")
        .select("holders", salt, "segment")
        .distinct()
    )
    matched_passages = (
        lookup_join(hits, segment_sets, ["seed"], "inner")
        .select("passage", "holders", "blocks")
        .distinct()
    )
    salted_passages = matched_passages.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return (
        salted_passages.join(salted_segments, ["holders", "block"])
        .select("passage", "segment")
        .distinct()
    )


def _segment_items(
    items: DataFrame, instructions: list[str], log_probs: np.ndarray, seed_rate: float
) -> DataFrame:
    """Split items into one row per segment. Identical segments have the same ``segment`` digest."""
    instruction_hashes = [
        words
        for instruction in instructions
        if len(words := hash_words([instruction])[0])
    ]

    def segment_texts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            item_segments = [
                _build_item_segments(words, instruction_hashes, log_probs, seed_rate)
                for words in _iter_word_hashes(texts)
            ]
            yield pa.array(item_segments, pa.list_(_SEGMENT_TYPE))

    segments = items.select(
        "item_id", inline(map_texts("text", segment_texts, _SEGMENTS_DDL))
    )
    content = concat(
        _digest("pattern"),
        _digest("own"),
        col("full_points").cast("string").cast("binary"),
    )
    return segments.withColumn("segment", _digest(content))


def _non_instruction_mask(
    words: np.ndarray, instructions: list[np.ndarray]
) -> np.ndarray:
    """Return a mask that is True for words outside every complete occurrence of an instruction."""
    mask = np.ones(len(words), bool)
    for instruction in instructions:
        for start in np.flatnonzero(words == instruction[0]):
            span = slice(start, start + len(instruction))
            if np.array_equal(words[span], instruction):
                mask[span] = False
    return mask


def _build_item_segments(
    words: np.ndarray,
    instructions: list[np.ndarray],
    log_probs: np.ndarray,
    seed_rate: float,
) -> list[tuple]:
    """Split an item into overlapping segments with their score masks, maximum score and seeds.

    All segments are normalised by the one with the most non-instruction words, so that matching
    a few words next to an instruction does not produce a high score.
    """
    score_mask = _non_instruction_mask(words, instructions)
    last_start = max(0, len(words) - _SEGMENT_WORDS)
    spans = [
        slice(start, start + _SEGMENT_WORDS)
        for start in [*range(0, last_start, _SEGMENT_WORDS // 2), last_start]
    ]
    spans = [span for span in spans if score_mask[span].sum() >= MAX_SEED_WORDS]
    if not spans:
        return (
            _build_item_segments(words, [], log_probs, seed_rate)
            if instructions
            else []
        )
    max_points = MATCH_SCORE * max(int(score_mask[span].sum()) for span in spans)
    return [
        (
            words[span].tobytes(),
            score_mask[span].tobytes(),
            max_points,
            _select_rare_seeds(words[span], score_mask[span], log_probs, seed_rate),
        )
        for span in spans
    ]


def _select_rare_seeds(
    words: np.ndarray, score_mask: np.ndarray, log_probs: np.ndarray, seed_rate: float
) -> np.ndarray:
    cum_log_probs = np.cumulative_sum(
        log_probs[words % _WORD_HASH_BUCKETS], include_initial=True
    )
    cum_scored_words = np.cumulative_sum(score_mask, include_initial=True)
    needs_seed = np.ones(len(words), bool)
    seeds = []
    for length, hashes in _iter_ngram_hashes(words):
        is_eligible = (
            cum_log_probs[length:] - cum_log_probs[:-length] <= np.log(seed_rate)
        ) | (length == MAX_SEED_WORDS)
        is_eligible &= cum_scored_words[length:] > cum_scored_words[:-length]
        seeds.append(hashes[is_eligible & needs_seed[:-1]])
        needs_seed = ~is_eligible & needs_seed[:-1]
    return np.unique(np.concatenate(seeds)).view(np.int64)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the items' seeds.

    A seed's top bits select a 64-bit block, and the next two 6-bit fields each select a bit within it.
    """
    shift = 64 - _BLOOM_ADDRESS_BITS
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift - bit_offset}) & 63))"
        for bit_offset in (6, 12)
    )
    seeds = items.select(explode("seeds").alias("seed"))
    nonzero_blocks = (
        seeds.groupBy(shiftrightunsigned("seed", shift))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    blocks = np.zeros(1 << _BLOOM_ADDRESS_BITS, np.int64)
    blocks[nonzero_blocks.column(0).to_numpy()] = nonzero_blocks.column(1).to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    shift = 64 - _BLOOM_ADDRESS_BITS
    blocks = bloom.take((hashes >> shift).view(np.int64))
    positions = np.flatnonzero(blocks != 0)
    for bit_offset in (6, 12):
        positions = positions[
            blocks[positions] >> (hashes[positions] >> (shift - bit_offset) & 63) & 1
            != 0
        ]
    return positions


def _extract_candidate_passages(
    parts: Iterator[pa.Array], bloom: np.ndarray
) -> Iterator[pa.Array]:
    for texts in parts:
        words, bounds = hash_words(as_strings(texts))
        hits = [
            (indices := _probe_bloom_filter(hashes, bloom), hashes[indices])
            for _, hashes in _iter_ngram_hashes(words)
        ]
        positions, seeds = map(np.concatenate, zip(*hits))
        order = np.argsort(positions)
        positions = positions[order]
        seeds = seeds[order].view(np.int64)
        rows = np.searchsorted(bounds, positions, "right") - 1
        chunk_starts = (positions - bounds[rows]) // _PASSAGE_WORDS * _PASSAGE_WORDS

        passages = [[] for _ in range(len(texts))]
        for run_start, run_end in pairwise(find_run_bounds(rows, chunk_starts)):
            row = rows[run_start]
            chunk_start = chunk_starts[run_start]
            start = max(0, chunk_start - _MARGIN_WORDS)
            passage = words[bounds[row] : bounds[row + 1]][
                start : chunk_start + _PASSAGE_WORDS + _MARGIN_WORDS
            ]
            passages[row].append(
                (start, passage.tobytes(), np.unique(seeds[run_start:run_end]))
            )
        yield pa.array(passages, pa.list_(_PASSAGE_TYPE))


def _align_pairs(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for start in range(0, len(columns[0]), _ALIGNMENT_BATCH_SIZE):
            patterns, score_masks, passages = (
                [
                    np.frombuffer(buffer, dtype)
                    for buffer in column.slice(start, _ALIGNMENT_BATCH_SIZE).to_pylist()
                ]
                for column, dtype in zip(columns, (np.uint32, bool, np.uint32))
            )
            yield pa.StructArray.from_arrays(
                align(patterns, score_masks, passages), ["points", "first", "last"]
            )
