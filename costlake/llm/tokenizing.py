"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 600_000

_WORDS_PER_CALL = 256
_OTHER, _LETTER, _SPACE, _MARK = range(4)


class TextEncoder:
    """Produces a tokenizer's exact ids as little-endian 32-bit integers, without adding special tokens.

    Byte-level tokenizers encode each word independently, so ids are cached per word, which avoids most of the work.
    Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.by_word = _encodes_words_independently(json.loads(self.definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, int)

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self.by_word:
            return list(map(self._encode_one, texts.to_pylist()))
        data, text_starts = _bytes_and_offsets(texts.cast(pa.string()))
        word_starts = self._word_starts(data, text_starts)
        words = _array_from_offsets(data, word_starts, pa.string()).dictionary_encode()
        ids, id_starts = _bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return _array_from_offsets(
            ids, id_starts[np.searchsorted(word_starts, text_starts)], pa.binary()
        ).to_pylist()

    def _word_starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return offsets where a byte-level pre-tokenizer always splits: between a letter and an ASCII non-letter, and
        before a space that precedes a letter.
        """
        kinds = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = (kinds[:-1] == _LETTER) & (kinds[1:] >= _SPACE)
        is_start[:-2] |= (kinds[:-1] == _SPACE) & (kinds[1:] == _LETTER)
        is_start[text_starts] = True
        return np.flatnonzero(is_start)

    def _ids_of(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of distinct words, evicting the least frequently used half of the cache when full."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            retained = np.argsort(-self._uses, kind="stable")[
                : MAX_REMEMBERED_WORDS // 2
            ]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        # Look up the cached words in the smaller input array to avoid building a hash table over the whole cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._uses = np.append(
            self._uses + (input_indices >= 0), np.ones(len(new_words), int)
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        ids = np.frombuffer(b"".join(map(self._encode_one, batches)), ID_TYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            _bytes_and_offsets(words)[1],
            side="right",
        )
        return _array_from_offsets(ids, token_offsets * ID_TYPE.itemsize, pa.binary())

    def _encode_one(self, text: str | list[str]) -> bytes:
        # Encode one text per call so the library uses only the core allocated to this task.
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Byte class lookup table. Characters in added tokens are not ``_MARK``, so those tokens are never split."""
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        kinds = {
            chr(byte): _MARK for byte in range(128) if chr(byte) not in added_chars
        }
        kinds |= dict.fromkeys(string.ascii_letters, _LETTER) | {" ": _SPACE}
        return bytes(kinds.get(chr(byte), _OTHER) for byte in range(256))


def _bytes_and_offsets(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each value's start offset, followed by the end offset."""
    lengths = pc.binary_length(values).to_numpy()
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), pa.scalar("", values.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), np.append(
        0, np.cumsum(lengths)
    )


def _array_from_offsets(
    data: np.ndarray, byte_offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(byte_offsets) - 1, buffers)


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch("(?![A-Za-z])[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )
