"""Test tokenizers against their reference libraries, and incremental rollups against a full recount."""

import base64
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mergemart.llm.token_counts import TOKEN_BATCHES, TOKEN_TOTALS, TokenRollup
from mergemart.llm.tokenization import SPLIT_PATTERN, Tokenizer
from mergemart.sources.store import Store
from tests.helpers import create_dataframe, values
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "a",
    "'s",
    "\n",
    "\xa0",
    "é",
    "1",
    "~",
    "\0~ ~\0",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_encode(tokenizer):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.content.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_token_counts(docs_df, tokenizer, encode):
    totals = defaultdict(lambda: np.zeros(3, int))
    for source, lang, text in values(docs_df, "source", "lang", "text"):
        totals[source, lang, tokenizer.version] += (
            1,
            len(encode(text or "")),
            len((text or "").encode()),
        )
    return {(*group, *sums) for group, sums in totals.items()}


def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_encode):
    encode = tokenizer.encoder()

    @settings(deadline=None, derandomize=True, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode(pa.array(texts)).to_pylist() == list(map(plain_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("character", [" ", "\u3000", "x"])
def test_long_single_character_run_round_trips(tokenizer, character):
    tokens = [
        base64.b64decode(line.split()[0]) for line in tokenizer.content.splitlines()
    ]
    text = f"a{character * 1_200_000}b"
    assert (
        b"".join(
            tokens[rank]
            for rank in tokenizer.encoder()(pa.array([text])).values.to_numpy()
        ).decode()
        == text
    )


def test_json_and_sentencepiece_tokenizers_run_on_executors(spark, plain_encode):
    text = "Hello <|endoftext|>  wörld"
    piece_tokenizer = Tokenizer.load("piece_bpe_32k.model")
    byte_tokenizer = Tokenizer.load("byte_bpe_50k.json")
    token_ids_df = documents(spark, [None, text]).select(
        byte_tokenizer.encode("text"), piece_tokenizer.encode("text")
    )
    expected = plain_encode(text), sentencepiece.SentencePieceProcessor(
        model_proto=piece_tokenizer.content
    ).encode(text)
    assert values(token_ids_df.toDF("bytes", "pieces")) == [([], []), expected]


def test_totals_reflect_inserts_updates_and_deletes_of_edge_case_rows(
    spark, store, odd_docs, tokenizer, plain_encode
):
    rollup = TokenRollup(store)
    assert (
        rollup.commit("empty", odd_docs.limit(0), [tokenizer])
        and rollup.totals().isEmpty()
    )
    rollup.commit("first", odd_docs, [tokenizer])
    assert set(values(rollup.totals())) == reference_token_counts(
        odd_docs, tokenizer, plain_encode
    )

    upsert_rows = [
        (5, "now shorter", "fr", "web", 0),
        (9, None, "en", "books", 0),
        (20, "new", "en", "web", 0),
    ]
    upserts_df = create_dataframe(spark, DOCUMENTS_SCHEMA, upsert_rows)
    deletes_df = create_dataframe(
        spark, "doc_id bigint", [(None,), (6,), (6,), (9,), (77,)]
    )
    rollup.commit("second", upserts_df, [tokenizer], deletes_df)
    current_df = (
        odd_docs.filter("doc_id NOT IN (5, 6, 9)")
        .select(upserts_df.columns)
        .union(upserts_df)
    )
    assert set(values(rollup.totals())) == reference_token_counts(
        current_df, tokenizer, plain_encode
    )
    assert rollup.document_counts().count() == current_df.count()


def test_batch_commit_is_idempotent_across_replays_and_failures(
    spark, store, tokenizer, monkeypatch
):
    docs_df = documents(spark, ["one two", "three"])
    TokenRollup(store).commit("insert", docs_df, [tokenizer])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(store, "replace", lambda *_: 1 / 0)
        TokenRollup(store).commit("delete", deletes=docs_df.filter("doc_id = 0"))

    restarted = TokenRollup(Store(spark, store.root))
    assert restarted.commit("delete", deletes=docs_df.filter("doc_id = 0"))
    assert not restarted.commit("insert", docs_df, [tokenizer])
    assert values(restarted.totals(), "n_documents", "n_tokens") == [(1, 1)]
    assert values(restarted.store.read(TOKEN_BATCHES), "batch_id", "n_tokens") == [
        ("delete", -2),
        ("insert", 3),
    ]


def test_tokenizer_versions_are_counted_separately_and_deletes_apply_to_all(
    spark, store, tokenizer
):
    rollup = TokenRollup(store)
    docs_df = documents(spark, ["a", "b"])
    new_tokenizer = Tokenizer.load("piece_bpe_32k.model")
    rollup.commit("old", docs_df, [tokenizer])
    rollup.commit("new", docs_df, [new_tokenizer])
    rollup.commit("delete", deletes=docs_df.filter("doc_id = 1"))
    assert values(store.read(TOKEN_TOTALS), "tokenizer", "n_documents") == [
        (tokenizer.version, 1),
        (new_tokenizer.version, 1),
    ]
