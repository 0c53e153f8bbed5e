"""Packs tokenised texts into training sequences of a fixed capacity.

Harmonic packing: a piece that fits k times into a sequence belongs to class k,
and k pieces of class k fill one sequence, so a task needs no knowledge of other
tasks' pieces and no shuffle.  To keep padding low a text is cut first: into whole
sequences, then into halves, quarters and so on of the capacity while what is left
is long, and the short rest goes whole into its class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clinilake.llm.tokens import encoder

END_OF_TEXT = 0
_BATCH_TOKENS = 1 << 20
Piece = tuple  # (row id, start in the text, ids, tokens of the text)


def cut(n: int, capacity: int, shortest: int) -> list[int]:
    """Lengths into which a text of ``n`` tokens is cut, in order."""
    lengths, part = [capacity] * (n // capacity), capacity // 2
    n %= capacity
    while n >= shortest and part >= shortest:
        if n >= part:
            lengths.append(part)
            n -= part
        part //= 2
    return lengths + [n] * (n > 0)


class Packer:
    """Fills the sequences of one task; at most one open sequence per class is held."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> list[Piece] | None:
        """The pieces of the sequence that this piece completes, if it does."""
        k = self.capacity // len(piece[2])
        self._open[k].append(piece)
        return self._open.pop(k) if len(self._open[k]) == k else None

    def rest(self) -> list[list[Piece]]:
        """Sequences of what is left in the open ones: longest piece first, each where it fits first."""
        room, bins = [], []
        for piece in sorted((p for ps in self._open.values() for p in ps), key=lambda p: -len(p[2])):
            at = next((i for i, free in enumerate(room) if free >= len(piece[2])), len(room))
            if at == len(room):
                room.append(self.capacity)
                bins.append([])
            room[at] -= len(piece[2])
            bins[at].append(piece)
        self._open.clear()
        return bins


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, shortest: int = 32,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset, ids.

    Every text, an empty or NULL one too, ends with token 0.  ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers.  ``offset`` is the
    piece's place in its sequence, without gaps from 0.  Rows with NULL or repeated
    ids are packed like any other; other columns are left out.
    """
    rows = docs.select(id_col, text_col)
    id_type = pa.int64() if dict(rows.dtypes)[id_col] == "bigint" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary), Packer(capacity)
        task = TaskContext.get().partitionId() << 32
        out, held, sequence = [], 0, 0

        def table() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 7
            types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              names=[id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def close(pieces: list[Piece]) -> int:
            nonlocal sequence
            at = 0
            for row, start, ids, total in pieces:
                out.append((row, start, len(ids), total, task + sequence, at, ids.tobytes()))
                at += len(ids)
            sequence += 1
            return at

        for batch in batches:
            for row, text in zip(*batch.columns, strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], dtype="<u4")
                start = 0
                for n in cut(len(ids), capacity, shortest):
                    if full := packer.add((row.as_py(), start, ids[start:start + n], len(ids))):
                        held += close(full)
                    start += n
                if held >= _BATCH_TOKENS:
                    yield table()
                    out, held = [], 0
        for pieces in packer.rest():
            close(pieces)
        if out:
            yield table()

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, start long, length long, "
                                "doc_tokens long, sequence_id long, offset long, ids binary")
