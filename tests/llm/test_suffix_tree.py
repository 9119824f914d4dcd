"""Tests for the probabilistic suffix tree."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from costlake.llm import phrases
from costlake.llm.phrases import END_TOKEN
from costlake.llm.suffix_tree import TreeConfig, score, train
from tests.building import settings
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.measuring import list_shuffle_files


def generate_document(seed: int) -> str:
    """Generate a mix of independent words and phrases whose last word depends on the previous one to three."""
    rng = Random(seed)
    phrase_pool = [
        "p",
        "q",
        "r",
        "one way",
        "a x b",
        "c x d",
        "e y y f",
        "g y y h",
        f"rare{seed % 150}",
    ]
    return " ".join(rng.choices(phrase_pool, [9, 9, 9, 4, 4, 4, 4, 4, 1], k=30))


TRAINING_DOCS = [generate_document(seed) for seed in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return train(make_documents(spark, TRAINING_DOCS))


def test_scores_match_brute_force_reference(spark, model):
    texts = [
        *(generate_document(seed) for seed in range(190, 230)),
        "Never SEEN words",
        "A X B",
        "",
        None,
    ]
    reference = brute_force.SuffixTree(TRAINING_DOCS)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert model.train_tokens == reference.tokens
    assert_rows_equal(
        score(make_documents(spark, texts), model).drop("mean_context"), expected
    )


def test_contexts_are_pruned_to_informative_length(model):
    def get_context_length(text: str) -> int:
        tokens = pa.array([*text.split(), END_TOKEN])
        return model.tree.predict(model.tree.symbols(tokens), np.array([len(tokens)]))[
            1
        ][-2]

    assert [
        get_context_length(text)
        for text in ("p q one way", "p q a x b", "p e y y f", "p unseen q")
    ] == [1, 2, 3, 0]


@pytest.mark.parametrize("context", ["", "p", "a x", "e y y", "unseen"])
def test_next_word_probabilities_are_positive_and_sum_to_one(model, context):
    counts = dict(model.vocabulary.collect()) | {"any unknown word": 0}
    texts = [[*context.split(), word, END_TOKEN] for word in counts]
    symbols = model.tree.symbols(pa.array([token for text in texts for token in text]))
    ratios = model.tree.predict(symbols, np.array(list(map(len, texts))))[0].reshape(
        len(texts), -1
    )[:, -2]
    assert ratios.min() > 0
    assert math.fsum(
        ratios * (np.array(list(counts.values())) + 0.5)
    ) / model.root_total == pytest.approx(1)


def test_held_out_text_scores_above_baseline_and_shuffled_text(spark, model):
    words = generate_document(999).split()
    scores_df = score(
        make_documents(
            spark, [" ".join(words), " ".join(Random(0).sample(words, len(words)))]
        ),
        model,
    )
    (ordered, shuffled), (baseline, shuffled_baseline) = collect_sorted_by_id(
        scores_df, "score"
    ), collect_sorted_by_id(scores_df, "base_score")
    assert shuffled < baseline < ordered and shuffled_baseline == pytest.approx(
        baseline
    )


@pytest.mark.parametrize("head_nodes", [0, 50])
def test_head_node_limit_does_not_affect_scores(spark, model, head_nodes):
    small_head_model = train(
        make_documents(spark, TRAINING_DOCS), TreeConfig(head_nodes=head_nodes)
    )
    assert len(small_head_model.tree.keys) <= head_nodes
    docs_df = make_documents(
        spark,
        [*TRAINING_DOCS[:20], generate_document(999), "Never SEEN words", "", None],
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows_equal(
            *(
                score(docs_df.union(docs_df), tree_model)
                for tree_model in (small_head_model, model)
            )
        )


def test_saturated_filter_does_not_affect_scores(spark, model, monkeypatch):
    monkeypatch.setattr(phrases, "_MAX_BLOCKS", 1)
    unfiltered_model = train(
        make_documents(spark, TRAINING_DOCS), TreeConfig(head_nodes=50)
    )
    docs_df = make_documents(
        spark, [*TRAINING_DOCS[:20], generate_document(999), "Never SEEN words"]
    )
    assert_rows_equal(
        *(score(docs_df, tree_model) for tree_model in (unfiltered_model, model))
    )


def test_training_and_scoring_clean_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    docs_df = spark.createDataFrame(
        list(enumerate(TRAINING_DOCS)), "doc_id long, text string"
    )
    scores_df = score(docs_df, train(docs_df, TreeConfig(max_context=1, head_nodes=0)))
    assert len(scores_df.collect()) == len(TRAINING_DOCS)
    assert list_shuffle_files(spark) <= files_before


def test_word_key_depends_on_every_byte_but_not_on_adjacent_words():
    variants = (
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(80)
        for char in "a\0é"
        for suffix_len in (0, 9)
    )
    words = sorted({END_TOKEN, *variants})
    keys = phrases.compute_word_keys(pa.array(words))
    assert len(set(keys) - {phrases.NO_PHRASE_KEY}) == len(words)
    assert list(
        phrases.compute_word_keys(pa.array(["other", *words[::-1]])[1:])
    ) == list(keys[::-1])


def test_learns_phrase_seen_three_times_in_large_corpus(spark):
    large_model = train(
        make_documents(spark, ["a " * 100_000] * 32 + ["open sesame"] * 3)
    )
    assert large_model.train_tokens > 3_000_000
    scores_df = score(
        make_documents(spark, ["open sesame", "sesame open"]), large_model
    )
    (ordered, swapped), (baseline, swapped_baseline) = collect_sorted_by_id(
        scores_df, "score"
    ), collect_sorted_by_id(scores_df, "base_score")
    assert swapped < baseline < ordered - 10 and swapped_baseline == pytest.approx(
        baseline
    )


def test_handles_edge_case_rows(spark):
    reference = brute_force.SuffixTree(text for _, text, *_ in EDGE_CASE_ROWS)
    scores_df = score(
        make_edge_case_documents(spark), train(make_edge_case_documents(spark))
    ).drop("mean_context")
    assert_rows_equal(
        scores_df,
        [(doc_id, *reference.scores(text)) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )


def test_handles_empty_training_corpus(spark):
    model = train(make_documents(spark, []))
    assert score(make_documents(spark, []), model).isEmpty()
    assert_rows_equal(
        score(make_documents(spark, ["a b"]), model), [(0, 3, 0, 0.0, 0.0, 0.0)]
    )
