"""Predefined corpus reports. Each takes a SparkSession and the input data directory, and returns a DataFrame."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from costlake.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    quality,
    sharding,
    site_templates,
    suffix_tree,
    url_rules,
)
from costlake.llm.minhash import MinHash
from costlake.llm.url_rules import ALLOW, BLOCK, PolicyRule
from costlake.sources.folders import create_scratch_folder

NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, threshold=0.85)
URL_POLICY = (
    PolicyRule(BLOCK, "net"),
    PolicyRule(ALLOW, "example.net", "/en/"),
    PolicyRule(BLOCK, "example.com", "/de/"),
    PolicyRule(ALLOW, "org", "/fr/"),
)
# Terms commonly found in the names of adult, advertising, gambling, drug and spam sites.
ABUSE_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
# DuckDB SQL equivalent of ``contamination_report``. The other reports use models that cannot be expressed in SQL.
CONTAMINATION_REPORT_SQL = (
    files(__package__) / "sql" / "contamination_report.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a suffix tree on 80% of the documents and score all of them with the tree and its unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    model = suffix_tree.train(documents.filter(~_is_held_out(folds=5)))
    return suffix_tree.score(documents, model).select(
        "doc_id",
        _is_held_out(folds=5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of similar byte size, with its position in the shard as ``slot``.

    Assignment depends on byte sizes and not just the id, so ``grown_shard`` (the assignment after adding one shard)
    cannot be known in advance and is null.
    """
    records = sharding.compute_record_metadata(read_table(spark, data_dir, "documents"))
    slot_map = sharding.plan_shards(
        records, sharding.SlotMapStore(spark, create_scratch_folder(spark)), NUM_SHARDS
    )
    return sharding.build_shard_manifest(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference prose, and quality filter result."""
    documents = read_table(spark, data_dir, "documents")
    return quality.assess_quality(documents, quality.learn_references(documents))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linking documents that share 85% of their 3-word shingles."""
    return near_duplicates.find_components(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_MINHASH
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and code point spans."""
    documents, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    span_strings = transform(
        "spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        array_join(span_strings, ",").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    pages = read_table(spark, data_dir, "pages")
    return site_templates.extract_text(pages, site_templates.learn_templates(pages))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train(documents.filter(~_is_held_out(folds=3)))
    predictions = language_id.identify_language(documents, model)
    return predictions.select(
        "doc_id", _is_held_out(folds=3).alias("held_out"), "lang_pred", "score"
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    documents = read_table(spark, data_dir, "documents")
    return packing.build_piece_manifest(
        packing.pack_documents(documents, default_tokenizer_file())
    ).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_POLICY``, falling back to rules mined from it and ``ABUSE_TERMS``."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = url_rules.mine_rules(
        url_rules.generate_weak_labels(pages, URL_POLICY, ABUSE_TERMS)
    )
    return url_rules.classify_urls(pages, URL_POLICY, mined_rules)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(1)
