"""Corpus pipeline that filters, deduplicates, decontaminates, redacts and packs raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. Every stage except
the last preserves the schema of the ``documents`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from costlake.llm import decontamination, near_duplicates, packing, quality, secret_scan
from costlake.llm.queries import default_tokenizer_file, read_table
from costlake.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or do not resemble prose in any corpus language."""
    return quality.filter_by_quality(docs, quality.learn_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster at 80% five-word shingle similarity. Documents without words are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied examples and recompute ``n_chars``. No rows are dropped."""
    return secret_scan.redact(docs, secret_scan.scan(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the piece manifest. Null text is treated as empty."""
    return packing.build_piece_manifest(
        packing.pack_documents(docs, default_tokenizer_file())
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
