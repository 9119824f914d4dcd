"""Packing tokenized documents into training sequences of one length, online and in bounded space.

Each partition keeps a fixed number of windows open. A document goes into the window that it fills best; if none has
room, the fullest is emitted. The windows still open at the end are merged, a few partitions at a time, so only they
are ever shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import accumulate, chain, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    floor,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    substr,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from costlake.llm.columns import null_to_empty
from costlake.llm.tasks import iter_chunks, with_arrow_batch_limit, share
from costlake.llm.tokenizing import ID_TYPE, TextEncoder
from costlake.sources.folders import materialize

ID_BYTES = ID_TYPE.itemsize
MERGE_FAN_IN = 16

_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_WINDOW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "number": pa.int64(),
        "open": pa.bool_(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class PackingConfig:
    """The layout of sequences.

    A window that would be emitted with more than ``max_padding`` free places is first filled with the head of the
    document that did not fit. Set it to ``sequence_length`` to cut no document that fits into one sequence.
    """

    sequence_length: int = 2_048
    open_windows: int = 32
    max_padding: int = 16
    end_id: int = 1
    pad_id: int = 0


@dataclass(frozen=True)
class Piece:
    """Consecutive ids of one document, ``start`` ids into it."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        """The ids from ``start`` to before ``end`` of this piece."""
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class _OpenWindow:
    free: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Best fit over a bounded number of open windows, which are kept fullest first."""

    def __init__(self, packing: PackingConfig):
        self.packing = packing
        self._windows: list[_OpenWindow] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Place pieces in turn, and yield each window as it is closed."""
        length = self.packing.sequence_length
        for piece in pieces:
            whole = len(piece) - len(piece) % length
            yield from (
                [piece.part(start, start + length)] for start in range(0, whole, length)
            )
            if whole < len(piece):
                yield from self._place(piece.part(whole, len(piece)))

    def leftovers(self) -> Iterator[list[Piece]]:
        """The windows that are still open when this is read."""
        yield from (window.pieces for window in self._windows)

    def finish(self) -> Iterator[list[Piece]]:
        """Close all windows. Those with too much padding are poured together, so that only the very last keeps it."""
        yield from (
            window.pieces
            for window in self._windows
            if window.free <= self.packing.max_padding
        )
        sparse = (
            window.pieces
            for window in self._windows
            if window.free > self.packing.max_padding
        )
        last = Packer(replace(self.packing, open_windows=1))
        yield from chain(last.pack(chain.from_iterable(sparse)), last.leftovers())

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        windows = self._windows
        by_room = attrgetter("free")
        if len(windows) == self.packing.open_windows and windows[-1].free < len(piece):
            fullest = windows.pop(0)
            if fullest.free > self.packing.max_padding:
                fullest.pieces.append(piece.part(0, fullest.free))
                piece = piece.part(fullest.free, len(piece))
            yield fullest.pieces
        best = bisect_left(windows, len(piece), key=by_room)
        window = (
            windows.pop(best)
            if best < len(windows)
            else _OpenWindow(self.packing.sequence_length)
        )
        window.pieces.append(piece)
        window.free -= len(piece)
        if window.free:
            insort(windows, window, key=by_room)
        else:
            yield window.pieces


def pack_documents(
    documents: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """One row per sequence: a gapless ``sequence_id``, ``n_tokens``, the padded ``token_ids`` and its ``pieces``.

    Ids are little-endian unsigned 32-bit integers. Every row of ``documents``, a repeated one too, gives its ids and
    then ``end_id``, so a null or empty text gives that id alone. A piece says which ids of which document stand at
    which ``offset``. Sequences are stored before they are numbered, so a lost executor changes nothing afterwards.
    ``tokenizer_file`` is read by the calling process.
    """
    encoder = share(documents.sparkSession, TextEncoder(tokenizer_file))
    end = np.array([packing.end_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in iter_chunks(batches):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.value.encode(chunk["text"])
            ):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(packing)
        return _to_record_batches(
            TaskContext.get().partitionId(),
            packer.pack(tokenize(batches)),
            packer.leftovers(),
        )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    levels = [
        materialize(
            with_arrow_batch_limit(texts).mapInArrow(
                pack_partition, from_arrow_schema(_WINDOW_SCHEMA)
            )
        )
    ]
    while (
        last_part := levels[-1].where("open").agg(F.max("part")).first()[0]
    ) is not None:
        levels.append(
            materialize(
                _repack_open_windows(
                    levels[-1].where("open"), packing, final=last_part < MERGE_FAN_IN
                )
            )
        )
    return _to_sequences(levels, packing)


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with its ``token_ids`` as they stand there and their checksum."""

    def with_ids(piece: Column) -> Column:
        ids = substr(
            "token_ids", piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES
        )
        return piece.withField("token_ids", ids)

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _repack_open_windows(
    leftovers: DataFrame, packing: PackingConfig, final: bool
) -> DataFrame:
    """Pack the pieces in the open windows of every ``MERGE_FAN_IN`` parts anew, the longest first."""

    def repack(windows: pa.Table) -> pa.Table:
        pieces = sorted(
            _iter_pieces(windows),
            key=lambda piece: (-len(piece), piece.doc_id or 0, piece.start),
        )
        packer = Packer(packing)
        closed = packer.pack(pieces)
        outcome = (
            (chain(closed, packer.finish()), ())
            if final
            else (closed, packer.leftovers())
        )
        return pa.Table.from_batches(
            _to_record_batches(windows["part"][0].as_py(), *outcome), _WINDOW_SCHEMA
        )

    merged = leftovers.withColumn("part", floor(col("part") / MERGE_FAN_IN))
    return merged.groupBy("part").applyInArrow(
        repack, from_arrow_schema(_WINDOW_SCHEMA)
    )


def _to_sequences(levels: list[DataFrame], packing: PackingConfig) -> DataFrame:
    closed = (
        rows.where(~col("open")).withColumn("level", lit(level))
        for level, rows in enumerate(levels)
    )
    windows = reduce(DataFrame.unionByName, closed)
    # These counts have one row per packing task, which bounds both the window and the broadcast.
    counts = windows.groupBy("level", "part").count()
    first_ids = counts.withColumn(
        "first_id", F.sum("count").over(Window.orderBy("level", "part")) - col("count")
    )
    padding = lit(np.array([packing.pad_id], ID_TYPE).tobytes())
    return windows.join(broadcast(first_ids), ["level", "part"]).select(
        (col("first_id") + col("number")).alias("sequence_id"),
        (octet_length("token_ids") / ID_BYTES).cast("int").alias("n_tokens"),
        rpad("token_ids", lit(packing.sequence_length * ID_BYTES), padding).alias(
            "token_ids"
        ),
        "pieces",
    )


def _to_record_batches(
    part: int, closed: Iterable[list[Piece]], left: Iterable[list[Piece]]
) -> Iterator[pa.RecordBatch]:
    def row(number: int, pieces: list[Piece], is_open: bool) -> dict:
        offsets = accumulate(map(len, pieces), initial=0)
        layout = [
            (piece.doc_id, piece.start, len(piece), piece.doc_tokens, at)
            for piece, at in zip(pieces, offsets)
        ]
        token_ids = b"".join(piece.ids for piece in pieces)
        return {
            "part": part,
            "number": number,
            "open": is_open,
            "token_ids": token_ids,
            "pieces": layout,
        }

    windows = chain(
        ((pieces, False) for pieces in closed), ((pieces, True) for pieces in left)
    )
    rows = (row(number, *window) for number, window in enumerate(windows))
    while batch := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _WINDOW_SCHEMA)


def _iter_pieces(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.to_pylist():
        for piece in window["pieces"]:
            ids = window["token_ids"][piece["offset"] * ID_BYTES :][
                : piece["length"] * ID_BYTES
            ]
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)
