"""Hash words and phrases (n-grams) to 64-bit keys and count them across a corpus.

A word's key is a hash of its bytes. A longer phrase's key is a hash of the keys of its context and its last word,
computed identically in NumPy and Spark.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from costlake.llm.tasks import to_list_array, iter_chunks, share, rebatch_by_group

# End-of-text token, also used as the context of a text's first word. Words are never empty, so it is unambiguous.
END_TOKEN = ""
# Sentinel key for a phrase that would begin before the start of its text.
NO_PHRASE_KEY = 0

_SPARK_SEED = 42
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_KEYS_PER_BLOCK = 4
_MAX_BLOCKS = 2**21
_TOKENS_PER_BUCKET = 2**19
_MIN_BUCKET_BITS = 11
# Number of keys processed at a time, so that they and their intermediate results fit in the CPU cache.
_CACHED_KEYS = 2**13


@dataclass(frozen=True)
class PhraseFilter:
    """A size-bounded Bloom filter used to reduce shuffle volume.

    It has no false negatives, and its false positive rate rises as it fills.
    """

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "PhraseFilter":
        """Build a filter from the ``key`` column. Each key sets three bits in one block."""
        blocks = np.zeros(min(df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS), np.int64)
        bitmask = expr(
            "shiftleft(1L, key & 63) | shiftleft(1L, (key >> 6) & 63) | shiftleft(1L, (key >> 12) & 63)"
        )
        block = pmod(shiftright("key", 18), lit(len(blocks))).cast("int").alias("block")
        block_masks = df.groupBy(block).agg(bit_or(bitmask).alias("bits")).toArrow()
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks)

    def with_keys(self, keys: np.ndarray) -> "PhraseFilter":
        """Return a copy of this filter with ``keys`` added."""
        # Tiling the blocks adds capacity while every existing key still maps to a block with its bits set.
        n_extra_blocks = min(
            len(keys) // _KEYS_PER_BLOCK, _MAX_BLOCKS - len(self.blocks)
        )
        blocks = np.tile(self.blocks, n_extra_blocks // len(self.blocks) + 1)
        np.bitwise_or.at(blocks, (keys >> 18) % len(blocks), _bits(keys))
        return PhraseFilter(blocks)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        might_contain = keys != NO_PHRASE_KEY
        for start in range(0, len(keys), _CACHED_KEYS):
            chunk = keys[start : start + _CACHED_KEYS]
            masks = _bits(chunk)
            might_contain[start : start + _CACHED_KEYS] &= (
                self.blocks[(chunk >> 18) % len(self.blocks)] & masks == masks
            )
        return might_contain


def tokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting an empty text or one with a trailing space yields a final empty token, which is END_TOKEN.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.value_lengths().to_numpy().astype(np.int64)


def compute_word_keys(tokens: pa.StringArray) -> np.ndarray:
    """Hash each token to its key, vectorized eight bytes at a time. Only very long tokens are hashed individually."""
    _, offsets, data = tokens.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(tokens) + 1, 4 * tokens.offset
    ).astype(np.int64)
    starts, sizes, data = offsets[:-1], np.diff(offsets), data.to_pybytes() + bytes(8)
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    keys = _extend_phrase_keys(
        sizes.view(np.uint64) * _XXHASH_PRIMES[0],
        lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
    )
    pending = np.flatnonzero(sizes > 8)
    for bytes_hashed in range(8, _LONG_WORD_BYTES, 8):
        bytes_left = sizes[pending] - bytes_hashed
        keys[pending] = _extend_phrase_keys(
            keys[pending],
            lanes[starts[pending] + bytes_hashed]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)],
        )
        pending = pending[bytes_left > 8]
    digests = (
        xxhash.xxh64_intdigest(data[start:end])
        for start, end in zip(starts[pending], offsets[pending + 1])
    )
    keys[pending] = np.fromiter(digests, np.uint64).view(np.int64)
    return keys


def compute_phrase_keys(
    word_keys: np.ndarray, lengths: np.ndarray, max_context: int
) -> np.ndarray:
    """Return a matrix whose row ``n`` holds the phrase key of each word together with the ``n`` words before it."""
    keys = np.empty((max_context + 1, len(word_keys)), np.int64)
    keys[0] = word_keys
    for depth in range(1, max_context + 1):
        context_keys = np.roll(keys[depth - 1], 1)
        if depth > 1:
            context_keys[np.cumsum(lengths) - lengths] = NO_PHRASE_KEY
        keys[depth] = np.where(
            context_keys == NO_PHRASE_KEY,
            NO_PHRASE_KEY,
            _extend_phrase_keys(context_keys, word_keys),
        )
    return keys


def extend_phrase_key(context: str, word: str) -> Column:
    """Compute a phrase's key from the columns holding the keys of its context and its last word."""
    rotated = shiftleft(context, 1).bitwiseOR(shiftrightunsigned(context, 63))
    return xxhash64(rotated.bitwiseXOR(col(word)))


def count_extensions(
    texts: DataFrame,
    frequent_filter: PhraseFilter,
    depth: int,
    min_count: int,
    n_tokens: int,
) -> DataFrame:
    """Count each ``context`` of ``depth`` words with its next ``word``, keeping those with ``count >= min_count``.

    A phrase can only be frequent if its prefix and suffix both pass ``frequent_filter``, which holds the shorter
    frequent phrases. Partial counts are shuffled as arrays, bucketed by key range. The number of buckets grows with
    ``n_tokens`` so that each can be aggregated in memory.
    """
    shared_filter = share(texts.sparkSession, frequent_filter)
    bucket_bits = max((n_tokens // _TOKENS_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS)
    column_names = ["context", "word", "count"]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, lengths = tokenize(chunk["text"])
            keys = compute_phrase_keys(compute_word_keys(words), lengths, depth - 1)
            maybe_frequent = shared_filter.value.passes(keys[-1])
            is_candidate = maybe_frequent & np.roll(maybe_frequent, 1)
            if depth > 1:
                is_candidate[np.cumsum(lengths) - lengths] = False
            indices = np.flatnonzero(is_candidate)
            phrase_keys, *columns = _sum_phrase_counts(
                keys[-1][indices - 1], keys[0][indices], np.ones(len(indices), np.int32)
            )
            buckets, sizes = np.unique(
                phrase_keys >> (64 - bucket_bits), return_counts=True
            )
            yield pa.record_batch(
                [buckets, *(to_list_array(column, sizes) for column in columns)],
                ["bucket", *column_names],
            )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in rebatch_by_group(batches, "bucket"):
            _, *columns = _sum_phrase_counts(
                *(group[name].flatten().to_numpy() for name in column_names)
            )
            yield pa.record_batch(
                [column[columns[-1] >= min_count] for column in columns], column_names
            )

    partial_counts = texts.mapInArrow(
        count_partition,
        "bucket long, context array<long>, word array<long>, count array<long>",
    )
    by_bucket = partial_counts.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(merge_counts, "context long, word long, count long")


def _bits(keys: np.ndarray) -> np.ndarray:
    return 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)


def _sum_phrase_counts(
    context_keys: np.ndarray, word_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, context, word and total count of each distinct phrase, sorted by key."""
    keys = _extend_phrase_keys(context_keys, word_keys)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first_indices = order[starts]
    return (
        keys[starts],
        context_keys[first_indices],
        word_keys[first_indices],
        np.add.reduceat(counts[order], starts, dtype=np.int64),
    )


def _extend_phrase_keys(context_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    """Compute the same keys as ``extend_phrase_key`` in NumPy."""
    keys = np.empty(len(word_keys), np.uint64)
    context_keys = context_keys.view(np.uint64)
    word_keys = word_keys.view(np.uint64)
    for start in range(0, len(keys), _CACHED_KEYS):
        chunk = slice(start, start + _CACHED_KEYS)
        keys[chunk] = _xxhash64(
            (context_keys[chunk] << 1 | context_keys[chunk] >> 63) ^ word_keys[chunk]
        )
    return keys.view(np.int64)


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of a long column in NumPy."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    lane = values * prime2
    state = (prime5 + np.uint64(_SPARK_SEED + 8)) ^ ((lane << 31 | lane >> 33) * prime1)
    state = (state << 27 | state >> 37) * prime1 + prime4
    for shift, prime in ((33, prime2), (29, prime3)):
        state ^= state >> shift
        state *= prime
    return state ^ state >> 32
