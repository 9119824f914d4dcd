"""Tests for tokenization and sequence packing."""

import os
import zlib
from collections import Counter
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from costlake.llm import tokenizing
from costlake.llm.packing import (
    Packer,
    PackingConfig,
    Piece,
    pack_documents,
    build_piece_manifest,
)
from costlake.llm.queries import default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return default_tokenizer_file()


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [list(map(len, pieces)) for pieces in windows]


def assert_round_trip(
    sequences_df, rows: list[tuple], tokenizer_file: str, sequence_length: int
) -> float:
    """Assert that each token is packed exactly once, at the position its piece records. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    sequences = sequences_df.collect()
    actual_tokens = Counter()
    checksums = {}
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4"), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens, offset = (
                ids[offset : offset + piece.length],
                offset + piece.length,
            )
            actual_tokens.update(
                (piece.doc_id, piece.doc_tokens, *token)
                for token in enumerate(piece_tokens.tolist(), piece.start)
            )
            checksums[sequence.sequence_id, piece.offset] = zlib.crc32(
                piece_tokens.tobytes()
            )
        assert (
            len(ids) == sequence_length
            and offset == sequence.n_tokens
            and not ids[offset:].any()
        )
    assert actual_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert {
        (row.sequence_id, row.offset): row.ids_crc32
        for row in build_piece_manifest(sequences_df).collect()
    } == checksums
    return 1 - actual_tokens.total() / (sequence_length * len(sequences))


@pytest.mark.parametrize(
    ("file_name", "by_word"),
    [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)],
)
def test_word_cache_does_not_change_token_ids(
    tokenizer_file, monkeypatch, file_name, by_word
):
    rng = Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'_1²é𠮷\u0301.<",
        "  ",
        " 's",
        "'ll",
        " word",
        "x" * 70,
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)
    ] + [""]
    path = os.path.join(os.path.dirname(tokenizer_file), file_name)
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokenizing.TextEncoder(path)
    batches = [pa.array(texts).slice(start, 500) for start in range(0, len(texts), 500)]
    encoded = chain.from_iterable(map(encoder.encode, batches))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoder.by_word == by_word
    assert [np.frombuffer(data, "<u4").tolist() for data in encoded] == [
        encoding.ids for encoding in expected
    ]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = Packer(PackingConfig(sequence_length=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(packer.pack(make_pieces(5, 7, 2, 6, 4, 23))) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[5, 3]]


def test_packer_splits_pieces_to_fill_windows_exceeding_max_padding():
    packer = Packer(PackingConfig(sequence_length=10, open_windows=2, max_padding=1))
    assert get_piece_lengths(packer.pack(make_pieces(6, 6, 9, 9))) == [
        [6, 4],
        [6, 4],
        [5, 5],
    ]
    assert get_piece_lengths(
        chain(packer.pack(make_pieces(7, 6)), packer.finish())
    ) == [[7, 3], [3]]


def test_merges_partial_windows_across_partitions_with_little_padding(
    spark, tokenizer_file
):
    rng = Random(2)
    texts = [generate_prose(seed, int(rng.lognormvariate(3, 1))) for seed in range(600)]
    config = PackingConfig(sequence_length=256, open_windows=4, max_padding=4)
    sequences_df = pack_documents(
        make_documents(spark, texts).repartition(20), tokenizer_file, config
    )
    assert (
        assert_round_trip(sequences_df, list(enumerate(texts)), tokenizer_file, 256)
        < 0.015
    )
    assert sequences_df.filter("n_tokens < 252").count() <= 1


def test_handles_edge_case_rows(spark, tokenizer_file):
    sequences_df = pack_documents(make_edge_case_documents(spark), tokenizer_file)
    assert_round_trip(
        sequences_df, [row[:2] for row in EDGE_CASE_ROWS], tokenizer_file, 2_048
    )


def test_handles_empty_input(spark, tokenizer_file):
    assert build_piece_manifest(
        pack_documents(make_documents(spark, []), tokenizer_file)
    ).isEmpty()
