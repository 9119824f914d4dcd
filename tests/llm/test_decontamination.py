"""Tests for benchmark decontamination."""

from random import Random

import pytest

from costlake.llm.decontamination import drop_contaminated, find_contamination
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_unique_words,
    make_edge_case_documents,
    generate_prose,
    with_clashing_columns,
)
from tests.measuring import get_physical_plan

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("max_automaton_text", [10**6, 120])
def test_contamination_matches_brute_force(spark, max_automaton_text):
    rng = Random(1)
    items = [
        (2, make_unique_words(0, 14)),
        (10, make_unique_words(3, 20)),
        (3, "Short, é𠮷 item!"),
        (4, "item"),
        (5, "?!"),
        (6, None),
    ]
    fragments = ["SHORT é𠮷", "Item", "items", "É𠮷", "x"]
    fragments += [
        make_unique_words(start, start + size)
        for start in range(10)
        for size in (5, 9, 10)
    ]
    texts = [
        rng.choice([" ", "_", "\n- ", "\xa0"]).join(rng.choices(fragments, k=6))
        for _ in range(200)
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items * 2),
        max_automaton_text=max_automaton_text,
    )
    rows = sorted(result_df.collect())
    summaries = [
        (
            row.n_words,
            sum(span.end_word - span.first_word for span in row.spans),
            row.item_ids,
        )
        for row in rows
    ]
    assert summaries == brute_force.contamination(texts, items)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "What is 2+2?", "It's é four")],
    )
    text = "𠮷𠮷 ...  WHAT\tis (2 + 2)? Well: it s é FOUR."
    (row,) = find_contamination(
        make_documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT\tis (2 + 2",
        "it s é FOUR",
    ]
    assert row.item_ids == ["q"]


def test_handles_edge_case_rows_in_single_udf_pass(spark):
    docs_df = make_edge_case_documents(spark)
    benchmark_df = with_clashing_columns(
        make_df(
            spark,
            BENCHMARK_SCHEMA,
            [(None, generate_prose(9, 60_000)[-200:]), (1, "one")],
        )
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert_rows_equal(
        clean_df, docs_df.filter("doc_id IS NULL OR doc_id NOT IN (4, -9)")
    )
    assert collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df).filter("size(spans) > 0"), "item_ids"
    ) == [[""], ["1"]]


def test_partitioned_benchmark_matches_single_automaton_on_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    words = generate_prose(6, 80).split()
    excerpts = [" ".join(words[start : start + 12]) for start in (0, 8, 16, 40, 60)]
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        list(enumerate([*excerpts, generate_prose(8, 10), "one"])),
    )
    result_df = find_contamination(docs_df, benchmark_df, max_automaton_text=200)
    assert sorted(map(str, result_df.collect())) == sorted(
        map(str, find_contamination(docs_df, benchmark_df).collect())
    )
    assert result_df.filter("size(spans) > 0").count() == 6


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, ["a"]), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
