"""Turn documents into packed matrices of token ids.

Every document is encoded with a byte-level BPE vocabulary and closed with an
end token.  A document longer than a row of ``width`` tokens is split into full
rows and a rest, so no token is lost.  The pieces are then packed best fit,
longest first: each goes to the open row with the least room that still holds
it.  The rows' free room is kept in a segment tree over the numbers 0 to
``width``, so that search takes a few steps however many rows are open.

Packing works on blocks of about ``block_tokens`` tokens within each task:
memory is bounded, nothing is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.text_words import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's texts are cut into the pieces that BPE merges."""

BLANKS_AT_ONCE = 950_000
"""White space that is encoded in one go; the pattern's engine gives up at about a million."""

_LONG_BLANKS = re.compile(r"\s{%d}(?=\s)" % BLANKS_AT_ONCE)

VOCABULARY_BYTES = 32_000_000
"""Largest vocabulary file that is sent to the executors."""

_SEGMENT = pa.struct([("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("length", pa.int32())])
_ARROW = pa.schema(
    [
        ("n_rows", pa.int32()),
        ("width", pa.int32()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("segments", pa.list_(_SEGMENT)),
    ]
)
_SCHEMA = (
    "n_rows int, width int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id:long,part:int,start:int,length:int>>"
)


class Rooms:
    """Rows by free room, with the tightest fit found in a segment tree."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``least``, and that room."""
        node = least + self.leaves
        if not self.counts[node]:
            # Up until a right-hand neighbour holds rows, then down its left edge.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Deal pieces, none longer than ``width``, into rows; returns the pieces of each row."""
    rooms, rows = Rooms(width), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, room = rooms.take(lengths[piece]) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        rooms.add(row, room - lengths[piece])
    return rows


def _matrices(docs: list[tuple[int | None, np.ndarray]], width: int, height: int, end_id: int) -> Iterator[dict]:
    """Pack encoded documents and yield matrices of up to ``height`` rows."""
    pieces = [(doc, part, ids[at : at + width]) for doc, ids in docs for part, at in enumerate(range(0, len(ids), width))]
    rows = best_fit_rows([len(ids) for _, _, ids in pieces], width)
    for first in range(0, len(rows), height):
        chosen = rows[first : first + height]
        matrix = np.full((len(chosen), width), end_id, dtype="<u4")
        places = np.zeros((len(chosen), width), dtype="<u4")
        ends, segments = [0], []
        for k, row in enumerate(chosen):
            at = 0
            for doc, part, ids in (pieces[p] for p in row):
                matrix[k, at : at + len(ids)] = ids
                places[k, at : at + len(ids)] = np.arange(len(ids))
                segments.append({"doc_id": doc, "part": part, "start": k * width + at, "length": len(ids)})
                at += len(ids)
                ends.append(k * width + at)
            if at < width:
                places[k, at:] = np.arange(width - at)
                ends.append((k + 1) * width)
        yield {
            "n_rows": len(chosen), "width": width, "input_ids": matrix.tobytes(), "position_ids": places.tobytes(),
            "cu_seqlens": ends, "segments": segments,
        }


def text_parts(text: str) -> list[str]:
    """The text whole, or cut within white space that is too long for the encoder."""
    cuts = [0, *(m.end() for m in _LONG_BLANKS.finditer(text)), len(text)] if len(text) > BLANKS_AT_ONCE else [0, len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def _pack(vocabulary, width: int, height: int, end_id: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        docs: list[tuple[int | None, np.ndarray]] = []
        tokens = 0

        def packed() -> Iterator[pa.RecordBatch]:
            for matrix in _matrices(docs, width, height, end_id):
                yield pa.RecordBatch.from_pylist([matrix], schema=_ARROW)

        for batch in slices(batches, "text"):
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*(t for part in text_parts(text or "") for t in encoding.encode_ordinary(part)), end_id], dtype="<u4")
                docs.append((doc, ids))
                tokens += len(ids)
                if tokens >= block_tokens:
                    yield from packed()
                    docs, tokens = [], 0
        yield from packed()

    return run


def packed_tokens(
    docs: DataFrame,
    vocabulary: str,
    width: int = 2048,
    height: int = 64,
    end_id: int = 50256,
    block_tokens: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into matrices of token ids, one matrix in each row.

    ``vocabulary`` is a rank file (base64 token and rank in each line) on the
    machine that starts the job, which sends its content to the executors;
    ``end_id`` is an id outside it.

    Returned columns: ``n_rows`` and ``width`` (the matrix's shape);
    ``input_ids`` and ``position_ids`` (little-endian 32-bit integers, row by
    row; positions start again at 0 with every segment); ``cu_seqlens``
    (cumulative segment lengths over the matrix, from 0; the padding that ends a
    row is a segment too); ``segments`` (document, part of it, first place and
    length).  The parts of a document, in order, are its tokens and ``end_id``.

    A null or empty text is a segment with only the end token, so each row of
    ``docs`` is found in the result, repeated ones as often as they occur and
    null ids as null.  An empty table gives no matrix.
    """
    content = Path(vocabulary).read_bytes()
    if len(content) > VOCABULARY_BYTES:
        raise ValueError(f"vocabulary file has {len(content)} bytes; at most {VOCABULARY_BYTES} are sent to executors")
    ranks = docs.sparkSession.sparkContext.broadcast(content)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_pack(ranks, width, height, end_id, block_tokens), _SCHEMA)
