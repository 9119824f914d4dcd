"""Score texts with a word-level probabilistic suffix tree (based on Ron, Singer and Tishby, 1996).

The root of the tree is the unigram distribution. A frequent context becomes a state only if its next-word distribution
diverges from what its shorter suffixes predict. Each word is scored in the longest state that matches the end of the
preceding text, and that state's distribution is smoothed with those of its suffixes down to the root.

The tree grows with the corpus, so it is trained and stored as tables of hashed phrases. The most frequent nodes (the
head) are broadcast, and the rest (the tail) are looked up with a join. In log space each node contributes a fixed
amount per occurrence, so the join shuffles only keys and partial sums, never text.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    zeroifnull,
)

from costlake.llm.columns import null_to_empty
from costlake.llm.phrases import (
    PhraseFilter,
    count_extensions,
    extend_phrase_key,
    compute_phrase_keys,
    tokenize,
    compute_word_keys,
)
from costlake.llm.tasks import (
    to_list_array,
    iter_chunks,
    with_arrow_batch_limit,
    releasing_shuffles,
    share,
)
from costlake.sources.folders import materialize, create_scratch_folder, scratch_scope

ROOT_PSEUDO_COUNT = 0.5

_WEIGHT_COLUMNS = ("base", "gain", "backoff", "reach")
_SUMS_SCHEMA = "n_known long, base_score double, lift double, depths long"
_SCORING_PARTS = 2
_HASHED_ROWS_PER_TASK = 2**19


@dataclass(frozen=True)
class TreeConfig:
    """Training parameters for the suffix tree.

    A phrase must occur at least ``min_count`` times. A context is retained if its log-likelihood gain exceeds
    ``penalty`` times the log of the corpus size for each word it predicts; 0.5 gives the Bayesian information
    criterion. ``discount`` is subtracted from each count to reserve mass for the shorter context. At most
    ``head_nodes`` nodes are broadcast; this limit does not affect scores.
    """

    max_context: int = 4
    min_count: int = 3
    penalty: float = 0.5
    discount: float = 0.75
    head_nodes: int = 2**18


@dataclass(frozen=True)
class ContextTree:
    """In-memory subset of the tree, sufficient to score texts that contain no other nodes.

    Each node is a phrase, and its weights are log10 factors. ``base`` is a word's unigram probability relative to an
    unknown word. ``gain`` is the probability of the phrase's last word relative to its backed-off estimate. If the
    phrase is a state, ``backoff`` is the probability mass reserved for its suffixes, and ``reach`` is how many words
    longer it is than its longest suffix state.
    """

    keys: np.ndarray
    base: np.ndarray
    gain: np.ndarray
    backoff: np.ndarray
    reach: np.ndarray
    unknown_mass: float
    max_context: int

    def symbols(self, tokens: pa.StringArray) -> np.ndarray:
        """Return the hash key of each token."""
        return compute_word_keys(tokens)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the node index for each key, or -1 if it is not found."""
        buckets, next_node = self._chains
        flat_keys = keys.ravel()
        nodes = np.full(keys.size, -1, np.int32)
        candidates = buckets[flat_keys & (len(buckets) - 1)]
        pending = np.flatnonzero(candidates >= 0)
        candidates = candidates[pending]
        while len(pending):
            is_match = self.keys[candidates] == flat_keys[pending]
            nodes[pending] = np.where(is_match, candidates, -1)
            candidates = next_node[candidates]
            unresolved = np.flatnonzero(~is_match & (candidates >= 0))
            pending = pending[unresolved]
            candidates = candidates[unresolved]
        return nodes.reshape(keys.shape)

    def predict(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-token arrays: longest-state to root probability ratio, state length and root probability."""
        nodes = self.find(compute_phrase_keys(symbols, lengths, self.max_context))
        base, gain, backoff, reach = (
            np.append(getattr(self, name), 0)[nodes].sum(axis=0)
            for name in _WEIGHT_COLUMNS
        )
        return (
            10 ** (gain + np.roll(backoff, 1)),
            np.roll(reach, 1),
            self.unknown_mass * 10**base,
        )

    @cached_property
    def _chains(self) -> tuple[np.ndarray, np.ndarray]:
        """Chained hash table on the low key bits: each bucket's first node and each node's successor, or -1."""
        buckets = np.full(4 << len(self.keys).bit_length(), -1, np.int32)
        next_node = np.full(len(self.keys), -1, np.int32)
        bucket_ids = self.keys & (len(buckets) - 1)
        order = np.argsort(bucket_ids)
        is_bucket_start = np.diff(bucket_ids[order], prepend=-1) != 0
        buckets[bucket_ids[order[is_bucket_start]]] = order[is_bucket_start]
        next_node[order[:-1]] = np.where(is_bucket_start[1:], -1, order[1:])
        return buckets, next_node


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model. ``vocabulary`` contains every training ``word`` with its ``count``.

    ``tree`` holds the most frequent nodes in memory, and the ``tail`` DataFrame holds the rest.
    """

    vocabulary: DataFrame
    train_tokens: int
    root_total: float
    tree: ContextTree
    tail: DataFrame


def train(documents: DataFrame, config: TreeConfig = TreeConfig()) -> SuffixTreeModel:
    """Train a model on whole texts, with one pass for word counts and one per context length.

    Texts are split on ASCII whitespace, with A-Z lowercased and ``END_TOKEN`` appended. Rows are not deduplicated.
    Empty input produces an empty model that assigns probability 1 to every token.
    """
    spark = documents.sparkSession
    location = f"{create_scratch_folder(documents.sparkSession)}/nodes"
    texts = with_arrow_batch_limit(documents).select(
        null_to_empty("text").alias("text")
    )
    with releasing_shuffles(spark):
        counts = texts.mapInArrow(_count_words, "word string, count long").groupBy(
            "word"
        )
        keyed = counts.agg(F.sum("count").alias("count")).mapInArrow(
            _with_keys, "word string, count long, key long"
        )
        words = materialize(keyed)
        num_tokens, vocab_size = words.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        root_total = num_tokens + ROOT_PSEUDO_COUNT * (vocab_size + 1)
        with scratch_scope():
            nodes = _learn_tree_nodes(
                texts, words.drop("word"), num_tokens, root_total, config
            )
            nodes.write.parquet(location)
        nodes = spark.read.schema(nodes.schema).parquet(location)
        in_head = F.col("count") > _max_tail_count(nodes, config.head_nodes)
    head = nodes.filter(in_head).select("key", *_WEIGHT_COLUMNS).toArrow()
    tree = ContextTree(
        *(col.to_numpy() for col in head.columns),
        ROOT_PSEUDO_COUNT / root_total,
        config.max_context,
    )
    return SuffixTreeModel(
        words.drop("key"),
        num_tokens,
        root_total,
        tree,
        nodes.filter(~in_head).drop("count"),
    )


def score(documents: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, mean context length and two log10 probabilities.

    ``score`` uses the full tree and ``base_score`` only the root. A null or empty text is scored as ``END_TOKEN``.
    Rows are scored in a few passes, each of which frees its scratch space before the next starts.
    """
    spark = documents.sparkSession
    location = f"{create_scratch_folder(documents.sparkSession)}/rows"
    texts = with_arrow_batch_limit(documents).select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    with releasing_shuffles(spark):
        head_bc = share(spark, model.tree)
        filter_bc = share(spark, PhraseFilter.of(model.tail).with_keys(model.tree.keys))
        num_parts = 1 if model.tail.isEmpty() else _SCORING_PARTS
        for part in range(num_parts):
            head_sums = texts.filter(
                pmod(F.hash("doc_id", "text"), lit(num_parts)) == part
            ).mapInArrow(
                lambda batches: (
                    _compute_head_sums(chunk, head_bc.value, filter_bc.value)
                    for chunk in iter_chunks(batches)
                ),
                f"doc_id long, n_tokens long, {_SUMS_SCHEMA}, wanted array<long>",
            )
            with scratch_scope():
                scores = _add_tail_scores(
                    materialize(
                        head_sums.withColumn("row", monotonically_increasing_id())
                    ),
                    model.tail,
                )
                scores.write.parquet(location, "append")
    return spark.read.schema(scores.schema).parquet(location)


def _learn_tree_nodes(
    texts: DataFrame,
    words: DataFrame,
    num_tokens: int,
    root_total: float,
    config: TreeConfig,
) -> DataFrame:
    """Build the tree level by level and return every node with its ``count`` and weights."""
    smoothed_count = F.col("count") + ROOT_PSEUDO_COUNT
    nodes = _to_nodes(words, base=log10(smoothed_count / ROOT_PSEUDO_COUNT))
    level = words.filter(F.col("count") >= config.min_count).withColumns(
        {
            "probability": smoothed_count / root_total,
            "suffix": lit(None).cast("long"),
            "depth": lit(0),
        }
    )
    for depth in range(1, config.max_context + 1):
        frequent_filter = PhraseFilter.of(level)
        if not frequent_filter.blocks.any():
            break
        counts = count_extensions(
            texts, frequent_filter, depth, config.min_count, num_tokens
        )
        phrases = materialize(_join_lower_order_stats(materialize(counts), level))
        states = materialize(
            _select_context_states(
                phrases, config.penalty * math.log(root_total), config.discount, depth
            )
        )
        level = materialize(_smooth_probabilities(phrases, states, config.discount))
        nodes = nodes.union(_to_nodes(level.filter("gain > 0"), gain=F.col("gain")))
        contexts = states.withColumnsRenamed(
            {"context": "key", "context_count": "count"}
        )
        nodes = nodes.union(
            _to_nodes(contexts, backoff=log10("backoff"), reach=F.col("reach"))
        )

    agg_exprs = F.max("count").alias("count"), *(
        F.sum(name).alias(name) for name in _WEIGHT_COLUMNS
    )
    return nodes.groupBy("key").agg(*agg_exprs)


def _to_nodes(phrases: DataFrame, **weights: Column) -> DataFrame:
    """Project phrases to the node schema with the given ``weights``, defaulting the others to zero."""
    return phrases.select(
        "key",
        "count",
        *(weights.get(name, lit(0)).alias(name) for name in _WEIGHT_COLUMNS),
    )


def _choose_join_strategy(df: DataFrame) -> str:
    """Return the join hint for a table that grows with the corpus: hash if partitions fit in memory, else merge."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if df.count() <= num_partitions * _HASHED_ROWS_PER_TASK
        else "shuffle_merge"
    )


def _join_lower_order_stats(counts: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Join each phrase to its context's count and to the probability and state depth inherited from its suffix.

    The context and suffix are at least as frequent as the phrase, so both joins always match.
    """
    contexts = lower_order.selectExpr(
        "key AS context", "count AS context_count", "suffix AS context_suffix"
    )
    suffix = when(F.col("context_suffix").isNull(), F.col("word")).otherwise(
        extend_phrase_key("context_suffix", "word")
    )
    join_hint = _choose_join_strategy(lower_order)
    phrases = counts.join(contexts.hint(join_hint), "context").select(
        extend_phrase_key("context", "word").alias("key"),
        "count",
        "context",
        "context_count",
        suffix.alias("suffix"),
    )
    suffixes = lower_order.selectExpr(
        "key AS suffix", "probability AS inherited", "depth AS inherited_depth"
    )
    return phrases.join(suffixes.hint(join_hint), "suffix")


def _select_context_states(
    phrases: DataFrame, penalty_per_word: float, discount: float, depth: int
) -> DataFrame:
    """Keep contexts whose count times KL divergence exceeds the penalty, pooling rare next words into one class."""
    count = F.col("count")
    total = F.col("context_count")
    contexts = phrases.groupBy("context", "context_count").agg(
        F.count("*").alias("words"),
        F.sum(count).alias("predicted"),
        F.sum("inherited").alias("expected"),
        F.sum(count * log(count / (total * F.col("inherited")))).alias("gain"),
        (depth - F.max("inherited_depth")).alias("reach"),
    )
    rare_count = total - F.col("predicted")
    expected_rare_count = total * greatest(
        1 - F.col("expected"), lit(sys.float_info.epsilon)
    )
    gain = F.col("gain") + rare_count * log(
        greatest(rare_count, lit(1)) / expected_rare_count
    )
    backoff = greatest(
        (rare_count + discount * F.col("words")) / total, lit(sys.float_info.epsilon)
    ).alias("backoff")
    return contexts.filter(gain > penalty_per_word * F.col("words")).select(
        "context", total, backoff, "reach"
    )


def _smooth_probabilities(
    phrases: DataFrame, states: DataFrame, discount: float
) -> DataFrame:
    """Compute each phrase's smoothed ``probability``, ``gain`` over the backed-off estimate, and state ``depth``."""
    mass = when(F.col("backoff").isNull(), 0.0).otherwise(
        (F.col("count") - discount) / F.col("context_count")
    )
    inherited = coalesce("backoff", lit(1.0)) * F.col("inherited")
    return phrases.join(states.drop("context_count"), "context", "left").select(
        "key",
        "count",
        "suffix",
        (mass + inherited).alias("probability"),
        log10(1 + mass / inherited).alias("gain"),
        (F.col("inherited_depth") + zeroifnull("reach")).alias("depth"),
    )


def _max_tail_count(nodes: DataFrame, capacity: int) -> int:
    """Return the highest count outside the ``capacity`` most frequent nodes, or 0 if all nodes fit."""
    for count, num_nodes in (
        nodes.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(capacity + 1)
    ):
        capacity -= num_nodes
        if capacity < 0:
            return count
    return 0


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            tokenize(chunk["text"])[0].value_counts().flatten(), ["word", "count"]
        )


def _with_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "word"):
        yield chunk.append_column(
            "key", pa.array(compute_word_keys(chunk["word"].cast(pa.string())))
        )


def _compute_head_sums(
    chunk: pa.RecordBatch, head: ContextTree, node_filter: PhraseFilter
) -> pa.RecordBatch:
    """Sum the head weights for each text, and list the phrase keys that may be in the tail as ``wanted``."""
    tokens, lengths = tokenize(chunk["text"])
    keys = compute_phrase_keys(
        head.symbols(tokens), lengths, head.max_context
    ).T.ravel()
    rows = np.repeat(
        np.arange(len(chunk), dtype=np.int32), lengths * (head.max_context + 1)
    )
    candidates = np.flatnonzero(node_filter.passes(keys))
    keys, rows = keys[candidates], rows[candidates]
    nodes = head.find(keys)
    hits = np.flatnonzero(nodes >= 0)
    misses = np.flatnonzero(nodes < 0)
    nodes, hit_rows = nodes[hits], rows[hits]

    def sum_by_row(weights: np.ndarray) -> np.ndarray:
        return np.bincount(hit_rows, weights, len(chunk)).astype(np.float64)

    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": lengths,
            "n_known": sum_by_row(head.base[nodes] > 0).astype(np.int64),
            "base_score": lengths * math.log10(head.unknown_mass)
            + sum_by_row(head.base[nodes]),
            "lift": sum_by_row(head.gain[nodes] + head.backoff[nodes]),
            "depths": sum_by_row(head.reach[nodes]).astype(np.int64),
            "wanted": to_list_array(
                keys[misses], np.bincount(rows[misses], minlength=len(chunk))
            ),
        }
    )


def _add_tail_scores(head_sums: DataFrame, tail: DataFrame) -> DataFrame:
    """Add tail weights to materialized ``_compute_head_sums`` output with unique ``row`` ids to get final scores.

    Every tail node is rarer than any head node, so the join has no hot keys unless a very different corpus is scored.
    """
    tail = tail.selectExpr("key", "base", "gain + backoff AS lift", "reach")
    matches = head_sums.select("row", explode("wanted").alias("key")).join(
        tail.hint(_choose_join_strategy(tail)), "key"
    )
    sums = {
        "n_known": count_if(F.col("base") > 0),
        "base_score": F.sum("base"),
        "lift": F.sum("lift"),
        "depths": F.sum("reach"),
    }
    tail_sums = matches.groupBy("row").agg(
        *(expr.alias(f"tail_{name}") for name, expr in sums.items())
    )
    joined = head_sums.join(tail_sums.hint("shuffle_merge"), "row", "left")
    return joined.withColumns(
        {name: F.col(name) + zeroifnull(f"tail_{name}") for name in sums}
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
        "base_score + lift AS score",
        "depths / n_tokens AS mean_context",
    )
