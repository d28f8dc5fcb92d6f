"""Packed token-id matrices, ready to be read by a training job.

Each task packs its own documents, block by block, by best-fit decreasing:
pieces are placed longest first, each into the open sequence with the least
room that still suffices. A segment tree over the possible amounts of room
finds that sequence in logarithmic time. No row is shuffled, and a task holds
one block of ids at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.llm.tokens import encoder
from quarry.sources.tables import load

ROW_TOKENS = 2048
# Ids that a task gathers before it packs them; larger blocks leave less padding.
BLOCK_TOKENS = 4_000_000


class RoomIndex:
    """Open sequences by remaining room, in a segment tree of their counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least
        ``length``, and that room; None if there is none."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """The pieces of each sequence, as positions in ``lengths``."""
    index, sequences = RoomIndex(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = index.take(lengths[piece])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(piece)
        if room > lengths[piece]:
            index.add(sequence, room - lengths[piece])
    return sequences


def token_matrix(
    documents: DataFrame,
    row_tokens: int = ROW_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per packed sequence.

    ``sequence_id`` is unique; ``input_ids`` holds ``row_tokens`` little-endian
    unsigned 32-bit ids, so the rows of a file form a matrix; unused places at
    the end are 0. ``cu_seqlens`` lists the cumulative segment lengths from 0,
    ``position_ids`` the positions (unsigned 16-bit up to 65,536 tokens, else
    32-bit), which restart at 0 with every segment and in the padding.
    ``doc_ids`` and ``starts`` tell which document each segment comes from and
    how many of its ids come before. Documents longer than a row are cut, and
    no id is lost. A NULL or empty text is its end-of-document id alone.
    """
    key = documents.schema[id_col].dataType
    schema = (
        T.StructType()
        .add("sequence_id", "long")
        .add("doc_ids", T.ArrayType(key))
        .add("starts", T.ArrayType(T.LongType()))
        .add("cu_seqlens", T.ArrayType(T.IntegerType()))
        .add("input_ids", "binary")
        .add("position_ids", "binary")
    )
    position = np.arange(row_tokens, dtype="<u2" if row_tokens <= 1 << 16 else "<u4")

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        # Retried tasks number their rows alike.
        following = TaskContext.get().partitionId() << 32

        def packed(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal following
            rows = []
            for members in best_fit_decreasing([len(ids) for _, _, ids in pieces], row_tokens):
                chosen = [pieces[i] for i in members]
                ends = np.cumsum([0, *(len(ids) for _, _, ids in chosen)])
                row = np.zeros(row_tokens, dtype="<u4")
                row[: ends[-1]] = np.concatenate([ids for _, _, ids in chosen])
                resets = np.concatenate([position[: len(ids)] for _, _, ids in chosen] + [position[: row_tokens - ends[-1]]])
                rows.append((following, [d for d, _, _ in chosen], [s for _, s, _ in chosen], ends, row.tobytes(), resets.tobytes()))
                following += 1
            for first in range(0, len(rows), 2000):
                columns = zip(*rows[first : first + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        pieces, held = [], 0
        types = None
        for batch in batches:
            types = [pa.int64(), pa.list_(batch.schema.types[0]), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py())
                pieces += [(doc.as_py(), start, ids[start : start + row_tokens]) for start in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= block_tokens:
                    yield from packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield from packed(pieces)

    return documents.select(id_col, text_col).mapInArrow(pack_blocks, schema)


def document_token_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table as packed rows of token ids."""
    return token_matrix(load(spark, base_dir, "documents"))
