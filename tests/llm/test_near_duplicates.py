"""Tests for near-duplicate detection."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from costlake.llm.minhash import MinHash
from costlake.llm.near_duplicates import drop_near_duplicates, find_components
from tests.building import settings
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
    make_edge_case_documents,
    generate_prose,
)


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def assert_matches_brute_force(
    spark, texts: list, width: int, percent: int, **options
) -> None:
    components = brute_force.near_duplicate_components(
        dict(enumerate(texts)), width, percent
    )
    shingle_counts = [len(brute_force.shingles(text, width)) for text in texts]
    expected = [
        (doc_id, shingle_counts[doc_id], component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]
    assert 1 < len(set(components.values())) < len(texts)
    assert_rows_equal(
        find_components(
            make_documents(spark, texts), MinHash(width, percent / 100), **options
        ),
        expected,
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, width, percent):
    rng = Random(width)
    texts = [
        apply_random_edits(generate_prose(seed, 120), rng.randrange(5), rng)
        for seed in range(25)
        for _ in range(6)
    ]
    edit_chain = [generate_prose(99, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts += [
        *edit_chain,
        "Two WORDS",
        " two\twords ",
        "two",
        "É a",
        "é a",
        "a a a a a a",
        "a a a a a",
        "",
        "",
        None,
    ]
    assert_matches_brute_force(spark, rng.sample(texts, len(texts)), width, percent)


def test_finds_all_duplicates_when_buckets_exceed_block_size(spark):
    rng = Random(4)
    # These share most of their shingles, so they collide in the same LSH buckets, but each matches only its own variant.
    colliding_texts = [
        f"{make_unique_words(0, 100)} {make_unique_words(1_000 * n, 1_000 * n + 12)}"
        for n in range(1, 70)
    ]
    variants = [f"{text} more" for text in colliding_texts[:45]]
    large_cluster = [
        apply_random_edits(generate_prose(1, 150), rng.choice([1, 1, 1, 4]), rng)
        for _ in range(150)
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_matches_brute_force(
            spark,
            [*colliding_texts, *large_cluster, *variants, *[large_cluster[0]] * 130],
            3,
            85,
            block_nodes=8,
        )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    texts = [
        make_unique_words(0, 102),
        make_unique_words(0, 87),
        make_unique_words(500, 702),
        make_unique_words(500, 671),
    ]
    assert collect_sorted_by_id(
        find_components(make_documents(spark, texts), MinHash(3, 0.85)), "component_id"
    ) == [0, 0, 2, 3]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold):
    minhash = MinHash(threshold=threshold)
    banding_miss_prob = (1 - threshold**minhash.band_width) ** minhash.bands
    pruning_miss_prob = sum(
        math.comb(n_compared, n_matches)
        * threshold**n_matches
        * (1 - threshold) ** (n_compared - n_matches)
        for n_compared, min_matches in minhash.least_matches.items()
        for n_matches in range(min_matches)
    )
    assert 0 < banding_miss_prob + pruning_miss_prob <= minhash.miss_probability


@pytest.mark.parametrize(("shared", "survivors"), [(170, 300), (100, 0)])
def test_signature_matches_are_binomial_and_dissimilar_pairs_are_pruned(
    shared, survivors
):
    minhash = MinHash(1, 0.85)
    texts = [
        make_unique_words(1_000 * pair, 1_000 * pair + size)
        for pair in range(300)
        for size in (200, shared)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = shared / 200
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.hashes, rel=0.25
    )
    assert (
        len(minhash.plausible(np.arange(0, 600, 2), np.arange(1, 600, 2), signatures))
        == survivors
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    expected = [
        (doc_id, 6 if doc_id == 7 else doc_id, doc_id != 7)
        for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(find_components(docs_df).drop("n_shingles"), expected)
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.filter("NOT doc_id <=> 7").distinct()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
