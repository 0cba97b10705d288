"""Test the byte-level language classifier: gradients, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from mergemart.llm.byte_network import ByteNetwork
from mergemart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from mergemart.llm.queries import document_languages
from tests.helpers import values
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def model(sample_docs):
    return fit_language_model(sample_docs)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *[
            array.astype(float)
            for array in vars(ByteNetwork.random(3, (1, 3), 4, 5, rng)).values()
        ]
    )
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = (
            rng.normal(size=weights.shape)
            * 1e-7
            * (network.reach if weights is network.filters else 1)
        )
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_held_out_documents(spark, data_dir, sample_docs):
    held_out = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(sample_docs, "doc_id")
    )
    is_correct = [
        expected == predicted
        for expected, predicted in values(held_out, "lang", "lang_pred")
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.99


def test_prediction_uses_full_text_not_just_prefix(spark, sample_docs, model):
    labelled = values(sample_docs, "lang", "text")
    english, german = (
        " ".join(text for lang, text in labelled if lang == target_lang)
        for target_lang in ("en", "de")
    )
    mixed_docs = documents(spark, [english[:30_000] + german[:90_000]])
    assert values(identify_language(mixed_docs, model), "lang_pred", "score") == [
        ("de", pytest.approx(0.75, abs=0.05))
    ]
    assert filter_by_language(mixed_docs, model, min_score=0.9).isEmpty()
    assert filter_by_language(mixed_docs, model, languages=["en"]).isEmpty()


def test_model_is_independent_of_row_order_and_extra_columns(sample_docs, model):
    refitted_model = fit_language_model(
        sample_docs.select("lang", "text").repartition(3)
    )
    assert np.array_equal(refitted_model.network.filters, model.network.filters)


def test_marks_texts_without_letters_undetermined_and_preserves_rows(odd_docs, model):
    predictions = values(
        identify_language(odd_docs, model), "doc_id", "lang_pred", "score", "result"
    )
    assert len(predictions) == odd_docs.count()
    assert [
        (doc_id, score)
        for doc_id, language, score, _ in predictions
        if language == "und"
    ] == [(1, 0), (2, 0), (3, 0), (4, 0)]
    assert all(
        0 <= score <= 1 and passthrough == "own result"
        for _, _, score, passthrough in predictions
    )


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    odd_docs,
):
    untrained_model = fit_language_model(odd_docs.withColumn("lang", lit(None)))
    assert set(values(identify_language(odd_docs, untrained_model), "lang_pred")) == {
        ("und",)
    }
    assert filter_by_language(odd_docs, untrained_model).count() == 7
