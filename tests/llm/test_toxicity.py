"""Test decoding against brute-force search, and scoring on held-out data. Insults and obfuscations are synthetic."""

from itertools import product

import numpy as np
import pytest

from mergemart.llm.deobfuscation import SYMBOL_TABLE, Decoder, build_lattice
from mergemart.llm.queries import document_toxicity, read_table
from mergemart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import create_dataframe, values
from tests.llm.corpus import documents

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "tr@$h!": "trash!",
    "s t u p i d": "stupid",
    "m.o.r.0.n": "moron",
    "looooser": "loser",
    "P4TH3T1C": "PATHETIC",
    "сlоwn": "clown",
    "the 5 c u m": "the scum",
}


@pytest.fixture(scope="module")
def model(spark, data_dir, sample_docs):
    return fit_toxicity_model(sample_docs, read_table(spark, data_dir, "labels"))


def compute_model_cost(char_model, text):
    cost, state = 0.0, 0
    for symbol in (int(SYMBOL_TABLE[ord(letter)]) for letter in f"{text} "):
        if symbol or state:
            cost += float(char_model.costs[state * 32 + symbol])
        state = (state * 32 + symbol) % 32**3 if symbol else 0
    return cost


@pytest.mark.parametrize("stretch", [*OBFUSCATED_WORDS, "a1!1|", "x-1_l l", "$$$h"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    costs = {}
    for path in product(*build_lattice(stretch)):
        candidate = "".join(letter for letter, _ in path)
        cost = sum(cost for _, cost in path) + compute_model_cost(
            model.characters, candidate
        )
        costs[candidate] = min(cost, costs.get(candidate, np.inf))
    assert costs[Decoder(model.characters).decode(stretch)] == pytest.approx(
        min(costs.values())
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    expected = OBFUSCATED_WORDS | {
        text: text
        for text in (None, "", "Version 2.0 of 1 2 3, with 50% and $5 in it!")
    }
    docs_df = documents(spark, list(expected))
    assert (
        dict(
            values(
                docs_df.select(
                    "text", model.characters.restore("text").alias("restored")
                )
            )
        )
        == expected
    )


def test_held_out_recall_precision_and_auc_meet_thresholds(spark, sample_data):
    sample_dir = str(sample_data / "sf0.1")
    held_out_df = (
        document_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    toxic, predicted, score, quality = np.array(
        values(held_out_df, "toxic", "predicted", "score", "quality")
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    # Exclude low-quality positives: some are labelled toxic but contain no toxic word, so no decoding could rank them.
    assert (
        score[(toxic == 1) & (quality == 1), None] > score[toxic == 0]
    ).mean() > 0.99


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    benign_text = "The erin of the onha and the thaner is with this. " * 5000
    scores_df = score_toxicity(
        documents(spark, [benign_text, f"{benign_text} 1d10t and m o r o n and tr4sh"]),
        model,
    )
    assert values(scores_df, "doc_id", "predicted", "cues") == [
        (0, 0, []),
        (1, 1, ["idiot", "moron", "trash"]),
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(None, 1), (1, None), (2, 0), (4, 7), (5, 1), (5, 0), (6, 0), (99, 1)]],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs, labels):
    fitted_model = fit_toxicity_model(
        odd_docs.limit(99 * bool(labels)),
        create_dataframe(spark, "doc_id bigint, toxic int", labels),
    )
    scored_rows = values(
        score_toxicity(odd_docs, fitted_model), "score", "predicted", "result"
    )
    assert len(scored_rows) == odd_docs.count()
    for score, predicted, passthrough in scored_rows:
        assert (
            0 < score < 1
            and predicted == (score >= 0.5)
            and passthrough == "own result"
        )
