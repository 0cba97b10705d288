"""Test each pipeline stage on edge cases, and the full pipeline end to end. All PII is synthetic."""

import base64
from collections import defaultdict

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from tests.helpers import create_dataframe, values
from tests.llm.corpus import DOCUMENTS_SCHEMA, LONG_TEXT, generate_text

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_text(7, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_dataframe(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def decode_documents(sequences, tokenizer):
    """Decode packed sequences into an ordered list of byte chunks per document ID."""
    vocab = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, tokenizer.content.splitlines())
    }
    chunks_by_doc = defaultdict(list)
    for row in sequences.toArrow().to_pylist():
        assert (
            len(row["token_ids"])
            == row["n_tokens"]
            == sum(row["piece_lengths"])
            <= 2048
        )
        token_ids = iter(row["token_ids"])
        for doc_id, start, length in zip(
            row["doc_ids"], row["token_starts"], row["piece_lengths"], strict=True
        ):
            chunks_by_doc[doc_id].append(
                (start, b"".join(vocab[next(token_ids)] for _ in range(length)))
            )
    return {
        doc_id: [chunk for _, chunk in sorted(chunks)]
        for doc_id, chunks in chunks_by_doc.items()
    }


def test_pipeline_applies_all_stages_and_output_decodes_to_retained_documents(
    spark, folder, tokenizer
):
    original = generate_text(0, 3000)
    texts = [
        original,
        "12345",
        original.upper(),
        f"{original} edited",
        f"{generate_text(1, 50)} {BENCHMARK_ITEM}",
    ]
    texts += ["ask bo@example.org", "plain"]
    rows = [
        (doc_id, text, "en", f"source {doc_id}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    create_dataframe(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    sequences = corpus_pipeline.run(spark, folder)
    decoded = {
        doc_id: b"".join(chunks).decode()
        for doc_id, chunks in decode_documents(sequences, tokenizer).items()
    }
    assert decoded == {0: original, 5: decoded[5], 6: "plain"}
    assert (
        decoded[5].startswith("ask ")
        and decoded[5].endswith(".org")
        and "bo@example" not in decoded[5]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 5, 5, 6, 6, 9, 10]),
        ("simhash_near_dedup", [None, 1, 4, 5, 6, 6, 9, 10]),
        ("benchmark_decontamination", [None, 1, 2, 3, 4, 5, 5, 6, 9, 10]),
        ("pii", [None, 1, 2, 3, 4, 5, 5, 6, 6, 9, 10]),
    ],
)
def test_stage_returns_retained_edge_case_rows_unchanged(
    spark, folder, odd_docs, name, kept
):
    result = STAGES[name](spark, odd_docs, folder)
    rows = values(result)
    assert result.dtypes == odd_docs.dtypes
    assert [row[0] for row in rows] == kept and set(rows) <= set(values(odd_docs))


def test_pii_stage_updates_length_and_preserves_other_columns(spark, folder, odd_docs):
    result = STAGES["pii"](
        spark, odd_docs.withColumn("text", concat("text", lit(" Dr. Wu"))), folder
    ).toArrow()
    passthrough = odd_docs.drop("text", "n_chars")
    assert values(result, *passthrough.columns) == values(passthrough)
    for text, length in values(result, "text", "n_chars"):
        assert text is None or (length == len(text) and "Wu" not in text)


def test_packing_stage_packs_edge_case_rows_including_duplicates(
    spark, folder, odd_docs, tokenizer
):
    chunks_by_doc = decode_documents(
        STAGES["best_fit_packing"](spark, odd_docs, folder), tokenizer
    )
    assert chunks_by_doc.keys() == {None, 3, 4, 5, 6, 9, 10}
    assert chunks_by_doc[5] == [generate_text(5, 40).encode()] * 2 and set(
        chunks_by_doc[6]
    ) == {generate_text(6, 40).encode(), BENCHMARK_ITEM.encode()}
    assert b"".join(chunks_by_doc[9]).decode() == LONG_TEXT


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        values(
            STAGES[name](spark, create_dataframe(spark, DOCUMENTS_SCHEMA, []), folder)
        )
        == []
    )
