"""Tests for the built-in corpus reports and the pipeline, using sample tables and synthetic cases."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from costlake.llm import queries
from costlake.sources.folders import materialize
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    documents_from_rows,
    make_edge_case_documents,
    generate_prose,
)
from tests.measuring import get_physical_plan


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(sample) -> pd.Series:
    return pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id").text


@pytest.fixture
def report(spark, sample):
    """Return a function that runs a report on the sample data and, if ``native``, asserts its plan has no Python operators."""

    def run_report(query, native: bool = False) -> pd.DataFrame:
        df = query(spark, sample)
        assert not (
            native and re.search("Python|Pandas|Arrow|RDD", get_physical_plan(df))
        )
        return df.toPandas().set_index(df.columns[0]).sort_index()

    return run_report


def write_tables(spark, data_dir: Path, docs_df, benchmark_texts: list[str]) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(
        spark, "item_id long, text string", list(enumerate(benchmark_texts))
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_suffix_tree_scores(report, texts):
    scores_pdf = report(queries.suffix_tree_scores)
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts.index
    ]
    reference = brute_force.SuffixTree(texts[~scores_pdf.held_out])
    actual = scores_pdf[["n_tokens", "n_known", "base_score", "score"]].itertuples(
        name=None
    )
    assert_rows_equal(
        list(actual),
        [(doc_id, *reference.scores(text)) for doc_id, text in texts.items()],
    )
    assert set(scores_pdf.train_tokens) == {reference.tokens}
    assert scores_pdf[scores_pdf.held_out].eval("score - base_score").sum() > 0


def test_shard_assignment(report, texts):
    manifest_pdf = report(queries.shard_assignment, native=True)
    shard_sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert list(manifest_pdf.index) == list(texts.index) and list(
        shard_sizes.index
    ) == list(range(24))
    assert shard_sizes.max() <= max(
        1.02 * shard_sizes.mean(), manifest_pdf["size"].max()
    )


def test_quality_report(report, texts, sample):
    quality_pdf = report(queries.quality_report, native=True)
    assert quality_pdf.iloc[:, :5].values.tolist() == [
        list(brute_force.quality_counts(text)) for text in texts
    ]
    labelled_pdf = quality_pdf.join(
        pd.read_parquet(f"{sample}/labels.parquet").set_index("doc_id"), how="inner"
    )
    assert labelled_pdf.query("quality == 1 and not base_failed").kept.all()
    assert labelled_pdf.query("quality == 0").kept.mean() < 0.2


def test_near_duplicate_classes(report, texts):
    expected = brute_force.near_duplicate_components(
        texts.to_dict(), width=3, percent=85
    )
    assert report(queries.near_duplicate_classes).component_id.to_dict() == expected


def test_contamination_report(spark, sample):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample}/{table}.parquet'"
            )
        expected = connection.sql(queries.CONTAMINATION_REPORT_SQL).to_arrow_table()
    result_df = queries.contamination_report(spark, sample)
    assert result_df.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_rows_equal(result_df, expected)


def test_page_texts(report, sample):
    articles = pd.read_parquet(f"{sample}/pages.parquet").html.str.extract(
        "(?s)<article>(.*)</article>"
    )[0]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert list(report(queries.page_texts).text) == expected


def test_language_predictions(report, sample):
    expected_langs = (
        pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id").lang
    )
    held_out_pdf = (
        report(queries.language_predictions).join(expected_langs).query("held_out")
    )
    assert list(held_out_pdf.index) == [
        doc_id
        for doc_id in expected_langs.index
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.95


def test_packing_manifest(report, texts):
    pieces_pdf = report(queries.packing_manifest)
    assert list(pieces_pdf.groupby("doc_id").length.sum()) == list(
        pieces_pdf.groupby("doc_id").doc_tokens.max()[texts.index]
    )
    tokens_per_sequence = pieces_pdf.groupby("sequence_id").length.sum()
    assert (
        tokens_per_sequence.max() <= 2_048 and tokens_per_sequence.mean() > 0.98 * 2_048
    )


def test_url_verdicts(spark, data_root):
    unmatched_pdf = (
        queries.url_verdicts(spark, f"{data_root}/sf0.1")
        .where("rule IS NULL")
        .toPandas()
    )
    is_abusive = unmatched_pdf.host.str.contains("|".join(queries.ABUSE_TERMS))
    assert is_abusive.any() and list(unmatched_pdf.verdict == "block") == list(
        is_abusive
    )


def test_each_pipeline_stage_affects_only_its_target_documents(spark, tmp_path):
    clean_texts = [generate_prose(seed, 300) for seed in range(12)]
    benchmark_text = generate_prose(50, 30)
    secret = "token = 9f3c07be52a1d8e64b70c2f5"
    dirty_texts = [
        generate_prose(20, 300).upper(),
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_prose(21, 99)} {benchmark_text}",
        f"{generate_prose(22, 99)} {secret}",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        make_documents(spark, [*clean_texts, *dirty_texts]),
        [benchmark_text],
    )

    docs_df, affected_ids = queries.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == previous_df.dtypes
        affected_ids.append(
            sorted(row.doc_id for row in previous_df.exceptAll(docs_df).collect())
        )
    assert affected_ids == [[12], [13, 14], [15], [16]]
    redacted_df = documents_from_rows(
        spark, [(16, f"{generate_prose(22, 99)} token = [SECRET]", "aa", "s")]
    )
    assert_rows_equal(docs_df, make_documents(spark, clean_texts).union(redacted_df))
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, data_dir).collect()
    } == {*range(12), 16}


@pytest.mark.parametrize(
    ("stage", "dropped"),
    list(zip(corpus_pipeline.STAGES, (6, 3, 1, 0))),
    ids=lambda param: str(param)[:20],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, dropped
):
    docs_df = make_edge_case_documents(spark)
    result_df = materialize(
        stage[1](spark, docs_df, write_tables(spark, tmp_path, docs_df, ["one", None]))
    )
    assert (result_df.dtypes, result_df.count()) == (
        docs_df.dtypes,
        len(EDGE_CASE_ROWS) - dropped,
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path / "odd", make_edge_case_documents(spark), []),
    )
    assert_rows_equal(
        pieces_df.where("start = 0").select("doc_id"), [(6,), (6,), (None,), (-9,)]
    )
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path / "empty", make_documents(spark, []), [])
    ).isEmpty()
