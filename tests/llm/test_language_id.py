"""Tests for language identification."""

import numpy as np
import pytest

from costlake.llm.gru import PAD, ByteGRU
from costlake.llm.language_id import TrainingConfig, identify_language, train
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    documents_from_rows,
    make_edge_case_documents,
    generate_prose,
)

SHORT_TRAINING = TrainingConfig(steps=60)
LABELLED_ROWS = [
    (seed, generate_prose(seed, 50, lang), lang, "s")
    for lang, count in (("aa", 90), ("bb", 10))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def model(spark):
    return train(documents_from_rows(spark, LABELLED_ROWS), SHORT_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU.random(3, 2, rng, np.float64)
    sequences = np.array([[0, 1, 2], [1, 1, 0], [2, 0, PAD], [0, PAD, PAD]])
    labels = np.array([0, 1, 1])
    gradient = network.gradients(sequences, labels)[1]
    weights_and_grads = (network.inputs[:, :, :3], gradient.inputs[:, :, :3]), *zip(
        network.weights[1:], gradient.weights[1:]
    )
    for weights, grads in weights_and_grads:
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[index] += delta
                losses.append(network.gradients(sequences, labels)[0])
            assert grads[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_network_uses_bidirectional_context_and_ignores_padding(model):
    def predict_proba(text: bytes, padding: int = 0) -> np.ndarray:
        return model.network.probabilities(np.array([[*text, *[PAD] * padding]]).T)[
            :, : len(text), 0
        ]

    assert np.allclose(predict_proba(b"the . of").sum(axis=0), 1)
    assert np.allclose(
        predict_proba(b"the . of"), predict_proba(b"the . of", padding=9), atol=1e-6
    )
    assert not np.allclose(
        predict_proba(b"the . of")[:, 4], predict_proba(b"the . zu")[:, 4], atol=1e-6
    )
    assert not np.allclose(
        predict_proba(b"the . of")[:, 4], predict_proba(b"und . of")[:, 4], atol=1e-6
    )


def test_classifies_held_out_texts_regardless_of_input_label(spark, model):
    expected_langs = ["aa", "bb"] * 50
    texts = [
        generate_prose(1_000 + seed, 3 + seed, lang)
        for seed, lang in enumerate(expected_langs)
    ]
    predictions_df = identify_language(make_documents(spark, texts, lang="bb"), model)
    assert collect_sorted_by_id(predictions_df, "lang_pred") == expected_langs
    assert all(
        0.6 < score <= 1 for score in collect_sorted_by_id(predictions_df, "score")
    )


def test_mixed_language_prediction_uses_full_text(spark, model):
    aa_text = generate_prose(1, 20_000)
    bb_text = generate_prose(2, 40_000, "bb")
    (row,) = identify_language(
        make_documents(spark, [f"{aa_text} {bb_text}"]), model
    ).collect()
    assert row.lang_pred == "bb"
    assert row.shares["aa"] == pytest.approx(
        len(aa_text) / (len(aa_text) + len(bb_text.encode())), abs=0.02
    )


def test_training_is_invariant_to_row_order_partitioning_and_duplicates(spark, model):
    retrained_model = train(
        documents_from_rows(
            spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 50
        ).repartition(5),
        SHORT_TRAINING,
    )
    assert all(
        map(np.array_equal, model.network.weights, retrained_model.network.weights)
    )


def test_training_samples_every_language_or_raises(spark):
    languages = [f"l{i:03d}" for i in range(300)]
    docs_df = documents_from_rows(
        spark,
        [(n, generate_prose(n, 10), lang, "s") for n, lang in enumerate(languages * 3)],
    )
    multilingual_model = train(docs_df, TrainingConfig(max_documents=300, steps=1))
    assert multilingual_model.languages == languages
    assert multilingual_model.pooled([b"long text " * 5_000]).sum() == pytest.approx(
        1, abs=1e-4
    )
    with pytest.raises(ValueError, match="more languages"):
        train(docs_df, TrainingConfig(max_documents=299))


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    predictions = identify_language(docs_df, train(docs_df, SHORT_TRAINING)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {1, 2, 3, None}
    assert collect_sorted_by_id(
        identify_language(make_documents(spark, ["12 + ² €", "1 the"]), model),
        "lang_pred",
    ) == ["und", "aa"]


def test_handles_single_language_unlabelled_and_empty_inputs(spark, model):
    docs_df = make_documents(spark, ["some words"])
    assert collect_sorted_by_id(
        identify_language(docs_df, train(docs_df)), "lang_pred"
    ) == ["aa"]
    assert collect_sorted_by_id(
        identify_language(docs_df, train(make_documents(spark, ["words"], lang=None))),
        "lang_pred",
    ) == ["und"]
    assert identify_language(make_documents(spark, []), model).isEmpty()
