"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Questions and answers are normalized to lowercase, space-separated words, and each word n-gram becomes a pattern.
Documents are normalized the same way and scanned in one pass regardless of the number of patterns. Matches are mapped
back to offsets in the original text. No shuffle is needed as long as the benchmark fits in a single automaton.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from costlake.llm.columns import document_key, nested_literal, null_to_empty
from costlake.llm.joins import sparse_lookup_join
from costlake.llm.tasks import with_arrow_batch_limit, share
from costlake.sources.folders import materialize

WINDOW_WORDS = 10
MAX_AUTOMATON_TEXT = 2**19
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_FINDINGS_TYPE = (
    "struct<n_words: long, item_ids: array<string>, "
    "spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def split_normalized_words(data: bytes) -> list[bytes]:
    """Split UTF-8 text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    return data.translate(_BYTE_NORMALIZATION_TABLE).split()


class BenchmarkMatcher:
    """Matches text against benchmark items. The automaton is built lazily in the process that uses it."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window_words: int):
        self.items = items
        self.window_words = window_words

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton that maps each n-gram to its word count and the ids of the items containing it."""
        automaton = ahocorasick.Automaton()
        for item_id, data in self.items:
            words = split_normalized_words(data)
            ngram_size = min(self.window_words, len(words))
            for start in range(len(words) - ngram_size + 1 if words else 0):
                pattern = _join_padded_words(words[start : start + ngram_size])
                if pattern not in automaton:
                    automaton.add_word(pattern, (ngram_size, set()))
                automaton.get(pattern)[1].add(item_id)
        automaton.make_automaton()
        return automaton

    def scan(self, data: bytes, prior_findings: dict) -> dict:
        """Scan one text and merge its findings with ``prior_findings`` from other automata."""
        words = split_normalized_words(data)
        normalized = _join_padded_words(words)
        item_ids = set(prior_findings["item_ids"])
        hits = [
            (span["first_word"], span["end_word"]) for span in prior_findings["spans"]
        ]
        words_read = position = 0
        for match_end, (ngram_size, matched_ids) in (
            self.automaton.iter(normalized) if len(self.automaton) else ()
        ):
            words_read += normalized.count(" ", position, match_end)
            position = match_end
            hits.append((words_read - ngram_size, words_read))
            item_ids |= matched_ids
        return {
            "n_words": len(words),
            "item_ids": sorted(item_ids),
            "spans": _to_original_spans(data, hits),
        }


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the sorted matching ``item_ids`` and the matched ``spans`` for each row.

    ``benchmark`` must have an ``item_id`` and the text columns in ``fields``, such as a question and an answer. A field
    shorter than ``window_words`` words is matched in full, and one with no words never matches. Item ids are cast to
    strings, with null as the empty string, and duplicate items count once. Spans are disjoint and end-exclusive, and
    give both word and code point offsets into the original text.

    Each automaton holds about ``max_automaton_text`` bytes of benchmark text and uses roughly 600 bytes of memory per
    byte. Larger benchmarks are sharded with identical results: the corpus is scanned once per shard and only hits are
    materialized.
    """
    df = documents.select("doc_id", "text")
    return _with_findings(
        df, benchmark, fields, window_words, max_automaton_text
    ).select("row.doc_id", "findings.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_automaton_text: int = MAX_AUTOMATON_TEXT,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    scanned = _with_findings(
        documents, benchmark, fields, window_words, max_automaton_text
    )
    return scanned.filter(size("findings.spans") == 0).select("row.*")


def _with_findings(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    max_automaton_text: int,
) -> DataFrame:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    texts = array(*(null_to_empty(field).cast("binary") for field in fields))
    items = benchmark.select(item_id, explode(texts).alias("data"))
    (total_bytes,) = items.agg(
        F.sum(octet_length("data") + octet_length("item_id") + 1)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / max_automaton_text)

    def scan_shard(df: DataFrame, shard: int, prior_findings: Column) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "data"), lit(num_shards)) == shard
        ).collect()
        matcher = BenchmarkMatcher(
            [(item.item_id, bytes(item.data)) for item in shard_items], window_words
        )
        return df.withColumn(
            "findings",
            _scan_text(share(documents.sparkSession, matcher), prior_findings),
        )

    empty_findings = nested_literal(
        {"n_words": 0, "item_ids": [], "spans": []}, _FINDINGS_TYPE
    )
    df = with_arrow_batch_limit(documents).select(
        struct("*").alias("row"), document_key().alias("document")
    )
    if num_shards == 1:
        return scan_shard(df, 0, empty_findings)
    hits = _aggregate_hits(
        [
            _materialize_hits(scan_shard(df, shard, empty_findings))
            for shard in range(1, num_shards)
        ]
    )
    return scan_shard(
        sparse_lookup_join(df, hits, ["document"]),
        0,
        coalesce("findings", empty_findings),
    )


def _materialize_hits(scanned: DataFrame) -> DataFrame:
    """Materialize the hits of one scan before the next starts, so no task needs two automata in memory."""
    return materialize(
        scanned.filter(size("findings.spans") > 0).select("document", "findings.*")
    )


def _aggregate_hits(hits: Sequence[DataFrame]) -> DataFrame:
    """Group findings from several scans by document, concatenating their arrays without merging overlaps."""
    array_columns = (
        flatten(collect_set(name)).alias(name) for name in ("item_ids", "spans")
    )
    findings = struct(F.max("n_words").alias("n_words"), *array_columns).alias(
        "findings"
    )
    return reduce(DataFrame.unionByName, hits).groupBy("document").agg(findings)


def _scan_text(matcher: Broadcast, prior_findings: Column) -> Column:
    @arrow_udf(_FINDINGS_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, findings in batches:
            results = [
                matcher.value.scan(text.as_py(), prior)
                for text, prior in zip(texts, findings.to_pylist())
            ]
            yield pa.array(results, findings.type)

    return scan(null_to_empty("row.text").cast("binary"), prior_findings)


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so patterns match only whole words. Latin-1 keeps one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _to_original_spans(data: bytes, hits: list[tuple[int, int]]) -> list[dict]:
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_offsets = (
        [match.span() for match in WORD_PATTERN.finditer(data.decode(errors="replace"))]
        if merged
        else []
    )
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": word_offsets[start][0],
            "end": word_offsets[end - 1][1],
        }
        for start, end in merged
    ]
