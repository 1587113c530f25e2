"""Token ids packed into rows of equal length, ready for training.

Texts become token ids with a public byte-level vocabulary.  Documents longer
than a row are split, and the pieces are packed best-fit decreasing: longest
first, each into the fullest row that still has room, which a segment tree
over the free space finds.  Rows are packed from the documents that a task
reads one after another, so no text or token is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Splits texts before byte pairs are merged; belongs to the rank files of the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ROW_TOKENS = 2048
PACK_TOKENS = 1 << 21  # packed together


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a ``.tiktoken`` rank file's content."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


class FreeSpace:
    """Rows by their free space, with a segment tree over the spaces that occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        at = space + self.leaves
        while at and not self.filled[at]:
            self.filled[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``need``, and that space."""
        at = need + self.leaves
        while not self.filled[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        space = at - self.leaves
        row = self.rows[space].pop()
        if not self.rows[space]:
            self.filled[at] = 0
            while at > 1 and not self.filled[at ^ 1]:
                at >>= 1
                self.filled[at] = 0
        return row, space


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` in each packed row; no row exceeds ``capacity``."""
    free, rows = FreeSpace(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, space = free.take(lengths[i]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > lengths[i]:
            free.add(row, space - lengths[i])
    return rows


def pack_tokens(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                row_tokens: int = ROW_TOKENS, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packed rows of ``row_tokens`` token ids.

    ``input_ids`` and ``position_ids`` are little-endian matrices' rows, of
    unsigned 16-bit numbers where all fit, else 32-bit.  ``cu_seqlens`` holds
    0 and the running total of segment lengths; positions restart at 0 with
    each segment.  ``doc_ids`` and ``doc_offsets`` say which document each
    segment comes from and at which of its tokens it begins, so documents can
    be put together again.  Every document, also a null or empty one, ends
    with the end-of-text id, the one after the last of the vocabulary, which
    also fills up rows.  ``ranks_path`` is a ``.tiktoken`` file, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = f.read()
    end = encoding(ranks).n_vocab
    kind = np.dtype("<u2" if max(end, row_tokens) < 1 << 16 else "<u4")
    schema = T.StructType([
        T.StructField("input_ids", T.BinaryType()), T.StructField("position_ids", T.BinaryType()),
        T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
        T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("doc_offsets", T.ArrayType(T.LongType()))])

    def packed(segments: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in schema]
        for row in best_fit_decreasing([len(s[2]) for s in segments], row_tokens):
            parts = [segments[i] for i in row]
            ids, positions = np.full(row_tokens, end, kind), np.zeros(row_tokens, kind)
            bounds = np.cumsum([0, *(len(p[2]) for p in parts)])
            for (_, _, tokens), at in zip(parts, bounds, strict=False):
                ids[at:at + len(tokens)] = tokens
                positions[at:at + len(tokens)] = np.arange(len(tokens))
            values = (ids.tobytes(), positions.tobytes(), bounds.tolist(), [p[0] for p in parts], [p[1] for p in parts])
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        types = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int64()))
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, segments, held, id_type = encoding(ranks).encode_ordinary, [], 0, pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = np.array([*encode(text.as_py() or ""), end], kind)
                segments += [(doc_id, at, tokens[at:at + row_tokens]) for at in range(0, len(tokens), row_tokens)]
                held += len(tokens)
                if held >= pack_tokens:
                    yield packed(segments, id_type)
                    segments, held = [], 0
        if segments:
            yield packed(segments, id_type)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
