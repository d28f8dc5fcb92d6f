"""Token ids of whole documents, computed batch by batch inside Spark tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How byte-level BPE splits a text before merging; belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKEN = "<|endoftext|>"
END_OF_DOCUMENT = 0
# Characters up to which the rank file is used.
LONG_TEXT = 200_000
# Ids of one output batch; bounds the memory of a Python worker.
BATCH_TOKENS = 2_000_000


class Encoder:
    """Byte-level BPE ids from the vocabulary files in ``folder`` (default:
    the folder that ``TOKENIZER_DIR`` names on the machine that runs the task).

    The rank file gives the same ids as the JSON file several times faster.
    Texts that spell out the special token, which the JSON file maps to
    its own id, and very long texts, where a run of blanks could exhaust the
    rank reader's stack, are read through the latter.
    """

    def __init__(self, folder: str | None = None):
        import tiktoken
        from tokenizers import Tokenizer

        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranked = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.complete = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def __call__(self, text: str | None) -> np.ndarray:
        """The text's ids followed by the end-of-document id; a NULL text is empty."""
        if not text:
            ids = []
        elif len(text) > LONG_TEXT or SPECIAL_TOKEN in text:
            ids = self.complete.encode(text, add_special_tokens=False).ids
        else:
            ids = self.ranked.encode_ordinary(text)
        return np.array([*ids, END_OF_DOCUMENT], dtype="<u4")


@lru_cache(maxsize=1)
def encoder(folder: str | None = None) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(folder)


def token_pieces(
    documents: DataFrame, piece_tokens: int, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document's token ids, cut into pieces of at most ``piece_tokens``.

    Returns the id column, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers as binary)
    and ``doc_tokens``. Each id lies in exactly one piece, and every document,
    even an empty one, has at least one. Other columns are left out.
    """
    key = documents.schema[id_col].dataType
    schema = T.StructType().add(id_col, key).add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple] = []
            held = 0

            def flush() -> pa.RecordBatch:
                at, start, length, ids, total = zip(*rows)
                columns = [batch.column(0).take(pa.array(at)), *map(pa.array, (start, length)), pa.array(ids, pa.binary()), pa.array(total)]
                return pa.RecordBatch.from_arrays(columns, names=schema.names)

            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py())
                for start in range(0, len(ids), piece_tokens):
                    piece = ids[start : start + piece_tokens]
                    rows.append((row, start, len(piece), piece.tobytes(), len(ids)))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield flush()
                    rows, held = [], 0
            if rows:
                yield flush()

    return documents.select(id_col, text_col).mapInArrow(cut, schema)
