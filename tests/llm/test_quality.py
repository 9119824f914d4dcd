"""Tests for document quality rules."""

from random import Random

import pytest
from pyspark.sql.functions import col

from costlake.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
    learn_references,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    make_documents,
    documents_from_rows,
    make_unique_words,
    make_edge_case_documents,
    generate_prose,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def generate_noise_documents(seed: int, n_words: int = 400) -> list[str]:
    """Generate low-quality texts: a navigation menu, all caps, symbols, numbers, and keywords without stop words."""
    words = generate_prose(seed, n_words).split()
    keywords = [word for word in words if len(word) > 5]
    numbers = [str(i * 7919) for i in range(n_words)]
    return [
        " | ".join(keywords),
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(numbers),
        " ".join(keywords),
    ]


@pytest.fixture(scope="module")
def references(spark):
    """Learn reference profiles from prose and noise, where duplicates of one noisy text outnumber all other rows."""
    texts = [
        (generate_prose(seed, 200, lang), lang)
        for lang in LANGUAGES
        for seed in range(40)
    ]
    texts += [
        (text, "aa")
        for text in [
            *generate_noise_documents(1),
            *[generate_noise_documents(2)[2]] * 200,
        ]
    ] + [(generate_prose(1, 50), "rare"), (generate_prose(2, 50), None)]
    return learn_references(
        documents_from_rows(
            spark, [(doc_id, *row, "s") for doc_id, row in enumerate(texts)]
        )
    )


def test_references_are_robust_to_noise_and_duplicates(references):
    words_by_lang = {
        reference.lang: set(map(str.lower, reference.words)) for reference in references
    }
    assert words_by_lang == {
        lang: set(stop_words) for lang, (stop_words, _) in LANGUAGES.items()
    }
    for reference in references:
        assert (
            sum(reference.word_shares)
            == pytest.approx(1)
            == sum(reference.class_shares)
        )
        assert (
            reference.class_shares[-1] == 0
            and 0.25 < 1 - reference.word_shares[-1] < 0.35
        )


def test_counts_match_brute_force(spark, references):
    rng = Random(3)
    fragments = [
        "a",
        "b",
        "A",
        "#<é𠮷>",
        "x\xa0y",
        "a b a b a b a b",
        "a b c d e f g h i",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\n\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)
    ] + ["a " * 8, "a " * 9]
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        assess_quality(make_documents(spark, texts), references).select(*COUNT_COLUMNS),
        expected,
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated = f"{make_unique_words(0, 15)} {make_unique_words(0, 15)}"
    texts = [
        make_unique_words(0, 19),
        make_unique_words(0, 20),
        f"{repeated} {make_unique_words(30, 100)}",
        f"{repeated} {make_unique_words(30, 99)}",
    ]
    quality_df = assess_quality(make_documents(spark, texts), references=[])
    assert (
        collect_sorted_by_id(quality_df, "base_failed"),
        collect_sorted_by_id(quality_df, "kept"),
    ) == ([1, 0, 0, 1], [0, 1, 1, 0])


def test_filter_drops_noise_and_keeps_prose_of_varying_length(spark, references):
    clean_texts = [
        generate_prose(100 + seed, n_words)
        for seed, n_words in enumerate([20, 30, 50, 60, 100, 300, 3_000] * 10)
    ]
    assert (
        collect_sorted_by_id(
            filter_by_quality(
                make_documents(spark, [*clean_texts, *generate_noise_documents(7)]),
                references,
            ),
            "text",
        )
        == clean_texts
    )


def test_word_distribution_check_skips_short_texts(spark, references):
    assert collect_sorted_by_id(
        assess_quality(
            make_documents(
                spark,
                [generate_noise_documents(8, 60)[-1], generate_noise_documents(8)[-1]],
            ),
            references,
        ),
        "kept",
    ) == [True, False]


def test_keeps_clean_text_with_wrong_missing_or_unknown_language_label(
    spark, references
):
    text = generate_prose(500, 900, "bb")
    rows = [
        (0, text, "aa"),
        (1, text, None),
        (2, generate_noise_documents(9)[-1], "rare"),
        (3, generate_noise_documents(9)[2], "rare"),
        (4, generate_noise_documents(9)[-1], None),
    ]
    quality_df = assess_quality(
        documents_from_rows(spark, [(*row, "s") for row in rows]), references
    )
    assert collect_sorted_by_id(quality_df, "kept") == [True, True, True, False, False]
    assert collect_sorted_by_id(quality_df, "reference_lang")[:2] == ["bb", "bb"]


def test_word_distribution_check_applies_to_last_of_many_languages(spark):
    languages = [f"l{i:03d}" for i in range(260)]
    rows = [
        (seed, generate_prose(seed, 200), lang, "s")
        for lang in languages
        for seed in range(5)
    ]
    learned_references = learn_references(documents_from_rows(spark, rows))
    assert [reference.lang for reference in learned_references] == languages
    docs_df = make_documents(
        spark,
        [generate_prose(9, 200), generate_noise_documents(9)[-1]],
        lang=languages[-1],
    )
    assert collect_sorted_by_id(
        assess_quality(docs_df, learned_references), "kept"
    ) == [True, False]


def test_jensen_shannon_distance(spark):
    cases = [
        ([2, 6], 8, [0.25, 0.75]),
        ([3, 0], 3, [0.0, 1.0]),
        ([4, 0], 4, [0.5, 0.5]),
        ([0, 0], 0, [0.5, 0.5]),
    ]
    df = make_df(spark, "counts array<int>, total int, shares array<double>", cases)
    distances = [
        value
        for (value,) in to_tuples(
            df.select(jensen_shannon_distance(*map(col, df.columns)))
        )
    ]
    assert distances == [0.0, 1.0, pytest.approx(0.557923, abs=1e-6), None]


def test_handles_edge_case_rows(spark, references):
    docs_df = make_edge_case_documents(spark)
    expected = [
        (doc_id, *brute_force.quality_counts(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        assess_quality(docs_df, learn_references(docs_df, min_documents=1)).select(
            *COUNT_COLUMNS
        ),
        expected,
    )
    assert_rows_equal(
        filter_by_quality(docs_df, references), docs_df.filter("n_chars > 100")
    )


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        learn_references(empty_df) == [] and filter_by_quality(empty_df, []).isEmpty()
    )
