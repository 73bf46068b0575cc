"""Packing: documents of any length in training windows of one size, with next to no padding.

Each task packs its documents online.  It keeps an array with the number of
partially filled windows at each fill level, and puts a document into the level
that makes the sum of their squares least.  That rule spreads windows over the
levels, so that for most lengths to come there is one that they fill exactly.
Only documents longer than a window are cut at this stage.

What stays open at the end, or beyond OPEN_WINDOWS, is poured together by cutting
documents until one window is left.  Its rest is dealt out over sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchup_analytics.llm import bpe
from matchup_analytics.llm.text_arrays import slices
from matchup_analytics.sources.tables import read_table

WINDOW_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: Partially filled windows that a task holds; their ids take 8 KB each at most.
OPEN_WINDOWS = 2048
#: Bytes of token ids in a batch of results.
BATCH_BYTES = 1 << 22
_ID_BYTES = 4


class Encoder(dict):
    """Token ids of pieces (words, digits, runs of signs), merged by the tokenizers library when first met."""

    def __init__(self, vocabulary: str) -> None:
        self.rules = bpe.Bpe(vocabulary)
        self.model = Tokenizer.from_str(vocabulary).model

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= bpe.KNOWN_PIECES:
            self.clear()
        if piece in self.rules.special:
            ids = [self.rules.special[piece]]
        else:
            signs = self.rules.signs
            ids = [t.id for t in self.model.tokenize("".join([signs[b] for b in piece.encode()]))]
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        pieces = (map(self.__getitem__, self.rules.split(block)) for block in self.rules.blocks(text))
        return b"".join(chain.from_iterable(pieces))


@lru_cache(maxsize=1)
def load_encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file's content, kept for later tasks of the process."""
    return Encoder(vocabulary)


@dataclass
class Piece:
    """A run of a document's tokens, from ``start`` on; ids are little-endian 32-bit numbers."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _ID_BYTES
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens),
        )


@dataclass
class OpenWindow:
    pieces: list[Piece] = field(default_factory=list)
    level: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.level += len(piece)

    def take(self, length: int) -> Piece:
        """The last piece, or as much of it as ``length`` allows."""
        piece = self.pieces.pop()
        if len(piece) > length:
            piece, rest = piece.cut(length)
            self.pieces.append(rest)
        self.level -= len(piece)
        return piece


class Packer:
    """Packs pieces into windows of ``size`` tokens; finished sequences are lists of pieces."""

    def __init__(self, size: int) -> None:
        self.size = size
        self._clear()

    def _clear(self) -> None:
        self.levels = np.zeros(self.size + 1, dtype=np.int64)  # open windows by level; both ends stay 0
        self.open: list[list[OpenWindow]] = [[] for _ in range(self.size)]

    def _keep(self, window: OpenWindow) -> None:
        if window.level:
            self.open[window.level].append(window)
            self.levels[window.level] += 1

    def best_level(self, length: int) -> int:
        """The level, or 0 for a new window, that makes the sum of squared level counts least.

        Of equal ones the fullest is chosen.
        """
        before = self.levels[: self.size - length + 1]
        after = self.levels[length:]
        # A window that leaves a level of k takes 2k - 1 off the sum, one that reaches it adds 2k + 1.
        growth = 2 * (after - before) + 2
        growth[0] -= 1
        growth[-1] -= 1
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if not len(piece):
            return
        level = self.best_level(len(piece))
        window = self.open[level].pop() if level else OpenWindow()
        self.levels[level] -= level > 0
        window.add(piece)
        if window.level == self.size:
            yield window.pieces
            return
        self._keep(window)
        if self.levels.sum() > OPEN_WINDOWS:
            self._keep((yield from self._pour()))

    def _pour(self) -> Generator[list[Piece], None, OpenWindow]:
        """Fills the fullest windows from the emptiest, and returns the one that is left."""
        windows = [w for level in self.open for w in level]
        self._clear()
        first, last = 0, len(windows) - 1
        while first < last:
            full = windows[last]
            full.add(windows[first].take(self.size - full.level))
            first += not windows[first].level
            if full.level == self.size:
                yield full.pieces
                last -= 1
        # The last window may have been emptied just as another became full.
        return windows[last] if first == last else OpenWindow()

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences of all open windows; the last ones have lengths that are powers of two."""
        rest = yield from self._pour()
        while rest.level:
            sequence = OpenWindow()
            length = 1 << (rest.level.bit_length() - 1)
            while sequence.level < length:
                sequence.add(rest.take(length - sequence.level))
            yield sequence.pieces


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, vocabulary_path: str, size: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of documents in sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id and text; other columns are ignored.  A document is the
    token ids of its whole text and END_ID; a null or empty text has END_ID alone,
    and a repeated row is another document.  ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence, and ``ids`` holds
    little-endian 32-bit numbers.  Every sequence has ``size`` ids or a power of
    two.  A partition is packed by itself, in the order of its rows, so a repeated
    task gives the same sequences as long as it reads the same rows.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_encoder(shared.value), Packer(size)
        sequence_id = TaskContext.get().partitionId() << 32
        end = struct.pack("<I", END_ID)
        id_type = pa.null()

        def sequences() -> Iterator[list[Piece]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column("doc_id").type
                for part in slices(batch):
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                        ids = encoder.encode(text.as_py() or "") + end
                        yield from packer.add(Piece(doc_id, 0, ids, len(ids) // _ID_BYTES))
            yield from packer.finish()

        rows, held = [], 0
        for pieces in sequences():
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, len(p), p.ids, p.doc_tokens, sequence_id, offset))
                offset += len(p)
            sequence_id += 1
            held += offset * _ID_BYTES
            if held >= BATCH_BYTES:
                yield _batch(rows, id_type)
                rows, held = [], 0
        if rows:
            yield _batch(rows, id_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    packed = pack_documents(read_table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
