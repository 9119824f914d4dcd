"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded, stratified sample. At inference it classifies every byte and mean-pools the
probabilities per document, so a mixed-language text yields the proportion of each language. Full texts are never
shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substr,
    try_element_at,
    when,
    xxhash64,
)

from costlake.llm.columns import nested_literal
from costlake.llm.gru import PAD, ByteGRU
from costlake.llm.tasks import (
    to_list_array,
    iter_chunks,
    expand_ranges,
    with_arrow_batch_limit,
    share,
)

UNDETERMINED = "und"
# Texts are split into segments of this size and batched, so a long text needs no more time steps than a short one.
SEGMENT_BYTES = 128
_SEGMENTS_PER_BATCH = 1_024
_PROBABILITIES_PER_BATCH = 2**23
_SAMPLING_RESOLUTION = 2**40


@dataclass(frozen=True)
class TrainingConfig:
    """Network size, sampling limits and training hyperparameters.

    The sample takes one excerpt of ``excerpt_chars`` from each of at most ``max_documents`` documents. It is balanced
    across languages as far as the data allows, with at least one excerpt each. Increase ``hidden`` for many languages.
    """

    max_documents: int = 8_000
    excerpt_chars: int = 512
    hidden: int = 8
    steps: int = 200
    batch: int = 64
    unrolled_bytes: int = 48
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its output labels."""

    languages: list[str]
    network: ByteGRU

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one row per text with language probabilities averaged over its bytes, or zeros if it is empty."""
        lengths = np.array([len(text) for text in texts])
        segment_counts = -(-lengths // SEGMENT_BYTES)
        segments = np.full(segment_counts.sum() * SEGMENT_BYTES, PAD, np.int16)
        byte_positions = expand_ranges(
            (np.cumsum(segment_counts) - segment_counts) * SEGMENT_BYTES, lengths
        )
        segments[byte_positions] = np.frombuffer(b"".join(texts), np.uint8)
        segments = segments.reshape(-1, SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), segment_counts)

        totals = np.zeros((len(texts), len(self.languages)))
        batch_size = min(
            _SEGMENTS_PER_BATCH,
            _PROBABILITIES_PER_BATCH // (SEGMENT_BYTES * len(self.languages) or 1) + 1,
        )
        for start in range(0, len(segments) if self.languages else 0, batch_size):
            sequences = np.ascontiguousarray(
                segments[start : start + batch_size].T, np.intp
            )
            probabilities = self.network.probabilities(sequences)
            probabilities *= sequences != PAD
            np.add.at(
                totals,
                text_indices[start : start + batch_size],
                probabilities.sum(axis=1).T,
            )
        return np.minimum(totals / np.maximum(lengths, 1)[:, None], 1)


def train(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Sampling depends only on the texts, not on row order or partitioning, and duplicate texts count once. Raises
    ``ValueError`` if there are more languages than ``config.max_documents``.
    """
    sample = _stratified_sample(
        documents.filter(col("lang").isNotNull() & _has_letter()), config
    )
    languages = sorted({lang for lang, _ in sample})
    rng = np.random.default_rng(config.seed)
    network = ByteGRU.random(config.hidden, len(languages), rng)
    corpora = [
        np.frombuffer(
            b" ".join(text for lang, text in sample if lang == code), np.uint8
        )
        for code in languages
    ]

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=config.batch)
        offsets = np.arange(config.unrolled_bytes)
        windows = [
            corpora[label].take(
                rng.integers(len(corpora[label])) + offsets, mode="wrap"
            )
            for label in labels
        ]
        return np.stack(windows, axis=1).astype(np.intp), labels

    if len(languages) > 1:
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        )
        network.fit((sample_batch() for _ in learning_rates), learning_rates.tolist())
    return LanguageModel(languages, network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, its pooled probability as ``score``, and per-language ``shares``.

    Predictions use only the text. If it is null or has no letters, or the model has no languages, the prediction is
    ``und`` with a score of 0. Ties go to the language that sorts first.
    """
    shared_model = share(documents.sparkSession, model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pooled = shared_model.value.pooled(chunk["text"].to_pylist())
            shares = to_list_array(
                pooled.ravel(), np.full(len(pooled), pooled.shape[1])
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "pooled": shares})

    text_bytes = (
        when(_has_letter(), col("text")).otherwise("").cast("binary").alias("text")
    )
    texts_df = with_arrow_batch_limit(documents).select(
        col("doc_id").cast("long"), text_bytes
    )
    scored_df = texts_df.mapInArrow(predict, "doc_id long, pooled array<double>")
    languages = nested_literal(model.languages, "array<string>")
    max_score = coalesce(array_max("pooled"), lit(0.0))
    language = when(
        max_score > 0, languages[array_position("pooled", max_score) - 1]
    ).otherwise(UNDETERMINED)
    shares = map_from_arrays(languages, "pooled")
    return scored_df.select(
        "doc_id",
        language.alias("lang_pred"),
        max_score.alias("score"),
        shares.alias("shares"),
    )


def _stratified_sample(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, bytes]]:
    """Sample excerpts by text hash, with probability inversely proportional to the language's distinct text count."""
    text_hash = xxhash64("text")
    bucket = pmod(text_hash, lit(_SAMPLING_RESOLUTION))
    stats_df = labelled_df.groupBy("lang").agg(count_distinct(text_hash), F.min(bucket))
    stats = {
        lang: {"texts": n, "first": min_bucket}
        for lang, n, min_bucket in stats_df.take(config.max_documents + 1)
    }
    if len(stats) > config.max_documents:
        raise ValueError(
            f"There are more languages than max_documents ({config.max_documents}); raise it."
        )
    lang_stats = try_element_at(
        nested_literal(stats, "map<string, struct<texts: long, first: long>>"),
        col("lang"),
    )
    expected_rank = when(bucket == lang_stats["first"], -1.0).otherwise(
        bucket / _SAMPLING_RESOLUTION * lang_stats["texts"]
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - config.excerpt_chars, lit(1)))
        + 1
    )
    excerpt = substr("text", start, lit(config.excerpt_chars)).cast("binary")
    sample_df = labelled_df.select(
        expected_rank.alias("rank"), "lang", excerpt.alias("excerpt")
    )
    sample_df = sample_df.filter(
        col("rank") < config.max_documents / max(len(stats), 1)
    ).distinct()
    return [
        (row.lang, bytes(row.excerpt))
        for row in sample_df.orderBy("rank", "lang").take(config.max_documents)
    ]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
