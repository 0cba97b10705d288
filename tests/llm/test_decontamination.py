"""Test seeded alignment against a reference Smith-Waterman implementation. All items and edits are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mergemart.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from mergemart.llm.characters import hash_words
from mergemart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from mergemart.llm.queries import benchmark_contamination, read_table
from tests.helpers import create_dataframe, values
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def benchmark(spark, *texts):
    return create_dataframe(spark, "item_id bigint, text string", enumerate(texts))


def reference_alignment_score(pattern, passage, unscored=()):
    scores = np.zeros((len(pattern) + 1, len(passage) + 1), int)
    for row, pattern_word in enumerate(pattern):
        match, gap = (0, 0) if pattern_word in unscored else (MATCH_SCORE, GAP_SCORE)
        for column, passage_word in enumerate(passage):
            diagonal = scores[row, column] + (
                match if pattern_word == passage_word else MISMATCH_SCORE
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal,
                scores[row, column + 1] + gap,
                scores[row + 1, column] + GAP_SCORE,
            )
    return scores.max()


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5),
    st.sampled_from([(), (0,), (0, 1)]),
)
def test_alignment_scores_and_spans_match_reference(pairs, unscored):
    patterns, passages = (
        [np.array(words, np.uint32) for words in side] for side in zip(*pairs)
    )
    alignments = align(
        patterns, [~np.isin(pattern, unscored) for pattern in patterns], passages
    )
    for (pattern, passage), score, start, end in zip(pairs, *alignments):
        assert (
            score
            == reference_alignment_score(pattern, passage, unscored)
            == reference_alignment_score(pattern, passage[start:end], unscored)
        )


def test_word_hashes_ignore_position_case_and_punctuation():
    hashes, offsets = hash_words(["Straße, ÉTÉ 42!", "", "漢字 été\nstraße"])
    assert offsets.tolist() == [0, 3, 3, 7]
    assert (
        hashes[0] == hashes[6] == hash_words(["straße"])[0][0]
        and hashes[1] == hashes[5]
    )
    assert len(set(hashes)) == 5


def test_detects_edited_copies_but_not_incidental_word_overlap(spark):
    item = generate_text("item", 40).split()
    long_item = generate_text("long item", 500).split()
    copies = {
        "verbatim": item,
        "shouted with commas": [f"{word.upper()}," for word in item],
        "every third word replaced": [
            "other" if index % 3 == 2 else word for index, word in enumerate(item)
        ],
        "words added and dropped": [*item[:8], "a", "b", *item[8:20], *item[23:]],
        "halves swapped": item[20:] + item[:20],
        "part of a long item": long_item[300:330],
    }
    uncontaminated = [item[:6], sorted(item), []]
    passages = map(" ".join, [*copies.values(), *uncontaminated])
    texts = [
        f"{generate_text(seed, 300)} {passage} {generate_text(-seed - 1, 50)}"
        for seed, passage in enumerate(passages)
    ]
    matches = values(
        find_contamination(
            documents(spark, texts),
            benchmark(spark, " ".join(item), " ".join(long_item)),
        )
    )
    assert [match[:2] for match in matches] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert matches[0][2:] == matches[1][2:] == (1.0, 300, 340)
    edited_copies = list(copies.values())[2:5]
    assert [score * 80 for _, _, score, _, _ in matches[2:5]] == [
        reference_alignment_score(item, words) for words in edited_copies
    ]


def test_detects_item_made_of_high_frequency_words(spark):
    item = "to be or not to be that is the question"
    docs = documents(
        spark, [f"{generate_text(seed, 3)} {item} " * 200 for seed in range(100)]
    )
    assert (
        find_contamination(docs, benchmark(spark, item), seed_rate=1e-12).count() == 100
    )


def test_detects_passage_shared_by_many_items(spark):
    passages = {
        n_items: generate_text(f"passage {n_items}", 300) for n_items in (32, 33, 300)
    }
    items = [
        f"{text} {generate_text(f'{n_items} {index}', 20)}"
        for n_items, text in passages.items()
        for index in range(n_items)
    ]
    suffix = " ".join(passages[300].split()[-13:])
    docs = documents(spark, [*passages.values(), suffix, generate_text("clean", 300)])
    items = benchmark(spark, *items)
    flags = values(flag_contamination(docs, items), "doc_id", "n_items", "score")
    assert flags == [
        (0, 32, 1.0),
        (1, 33, 1.0),
        (2, 300, 1.0),
        (3, 300, 13 / 64),
        (4, 0, 0.0),
    ]
    assert values(drop_contaminated(docs, items), "doc_id") == [(4,)]


def test_edited_item_variant_is_scored_on_all_words(spark):
    variants = [generate_text("problem", 60).split() for _ in range(40)]
    for item_id, words in enumerate(variants):
        words[8:58:10] = [f"v{item_id}x{index}" for index in range(5)]
    edited_copy = [*variants[7][:28], "changed", *variants[7][29:]]
    matches = find_contamination(
        documents(spark, [" ".join(edited_copy)]),
        benchmark(spark, *map(" ".join, variants)),
    )
    expected = [
        (item_id, reference_alignment_score(words, edited_copy) / 120)
        for item_id, words in enumerate(variants)
    ]
    assert values(matches, "item_id", "score") == expected


def test_configured_instructions_are_ignored_when_matching(spark):
    instruction = generate_text("instruction", 90)
    prompt = generate_text("prompt", 12)
    qa_pairs = [
        (generate_text(f"question {index}", 20), generate_text(f"answer {index}", 10))
        for index in range(40)
    ]
    items = [
        f"{instruction} {question} {prompt} {answer}" for question, answer in qa_pairs
    ]
    prefix = " ".join(items[5].split()[:96])
    texts = [
        items[3],
        " ".join(qa_pairs[4]),
        prefix,
        f"{instruction} {generate_text('another question', 20)} {prompt}",
    ]
    matches = find_contamination(
        documents(spark, texts),
        benchmark(spark, *items),
        instructions=[instruction, prompt],
    )
    assert values(matches) == [
        (0, 3, 1.0, 90, 132),
        (1, 4, 1.0, 0, 30),
    ]


def test_detects_duplicate_and_heavily_templated_items(spark):
    duplicate_item = generate_text("repeated", 20)
    templated_items = [f"{generate_text('blank', 20)} {index}" for index in range(40)]
    items = benchmark(spark, *templated_items, *[duplicate_item] * 40)
    flags = flag_contamination(
        documents(spark, [templated_items[7], duplicate_item]), items
    )
    assert values(flags, "doc_id", "n_items", "item_id", "score") == [
        (0, 40, 7, 1.0),
        (1, 40, 40, 1.0),
    ]


def test_sample_contamination_flags_match_substring_search(
    spark, data_dir, sample_docs
):
    items = values(read_table(spark, data_dir, "benchmark"), "text")
    expected = [
        (doc_id, any(item in text for (item,) in items))
        for doc_id, text in values(sample_docs, "doc_id", "text")
    ]
    assert (
        values(benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    items = benchmark(
        spark,
        None,
        "",
        "12 34 46",
        LONG_TEXT[-300:],
        generate_text(8, 40),
        generate_text(5, 40),
        generate_text(5, 40),
    )
    flags = values(
        flag_contamination(odd_docs, with_conflicting_columns(items)),
        "doc_id",
        "n_items",
        "item_id",
    )
    assert len(flags) == odd_docs.count()
    assert [flag for flag in flags if flag[1]] == [
        (None, 1, 4),
        (5, 2, 5),
        (5, 2, 5),
        (9, 1, 3),
    ]


def test_empty_benchmark_flags_no_documents(spark, odd_docs):
    assert set(
        values(flag_contamination(odd_docs, benchmark(spark)), "contaminated", "score")
    ) == {(False, 0)}
