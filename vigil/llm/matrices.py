"""Token-id matrices for training, packed by best-fit decreasing.

Each task packs the documents it reads, so texts and ids are never shuffled.
Thousands of documents per task leave only its last few sequences partly
filled.  Memory stays bounded because a task packs and writes its documents in
portions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vigil.llm.packing import END, VOCABULARY, cut
from vigil.llm.tables import documents
from vigil.llm.tokens import file_bytes, library_encoder
from vigil.llm.words import slices

PORTION = 8_000_000
ROWS = 128
SCHEMA = "matrix_id long, n_rows int, ids binary, cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, pieces array<int>"


class RoomTree:
    """Finds the sequence with the least sufficient room: a segment tree over room sizes."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.most = [-1] * (2 * self.size)  # greatest room with an open sequence, below each node
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _update(self, room: int) -> None:
        node = self.size + room
        self.most[node] = room if self.open[room] else -1
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        if len(self.open[room]) == 1:
            self._update(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the fullest sequence that still has ``length`` left, removed from the tree."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.size:
            node *= 2
            if self.most[node] < length:
                node += 1
        room = node - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._update(room)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence, in order."""
    tree, sequences = RoomTree(capacity), []
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        room, sequence = tree.take(length) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(k)
        if room > length:
            tree.add(room - length, sequence)
    return sequences


def _matrices(tokenizer: bytes, capacity: int):
    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        encoder, waiting, held = library_encoder(tokenizer), [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[a:b], END).astype("<u4")
                    waiting += [(doc_id, k, own[s : s + n]) for k, (s, n) in enumerate(cut(len(own), capacity))]
                    held += len(own)
                    if held >= PORTION:
                        yield waiting
                        waiting, held = [], 0
        if waiting:
            yield waiting

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for pieces in portions(batches):
            sequences = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), capacity)
            for first in range(0, len(sequences), ROWS):
                rows = sequences[first : first + ROWS]
                matrix, bounds, resets, names = np.full((len(rows), capacity), END, "<u4"), [0], [], []
                for r, members in enumerate(rows):
                    at = 0
                    for k in members:
                        doc_id, piece, ids = pieces[k]
                        matrix[r, at : at + len(ids)] = ids
                        resets.append(r * capacity + at)
                        names.append((doc_id, piece))
                        at += len(ids)
                        bounds.append(r * capacity + at)
                    if at < capacity:
                        resets.append(r * capacity + at)
                        names.append((None, -1))
                        bounds.append((r + 1) * capacity)
                row = {
                    "matrix_id": [number], "n_rows": [len(rows)], "ids": [matrix.tobytes()], "cu_seqlens": [bounds],
                    "position_resets": [resets], "doc_ids": [[n[0] for n in names]], "pieces": [[n[1] for n in names]],
                }
                number += 1
                yield pa.RecordBatch.from_pydict(row, _ARROW)

    return run


_ARROW = pa.schema(
    [
        ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32())),
    ]
)


def token_matrices(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """All documents as packed matrices of little-endian unsigned 32-bit token ids.

    Each row is one matrix of ``n_rows`` x ``capacity`` ids.  ``cu_seqlens``
    holds the cumulative segment lengths over the matrix read row by row,
    unfilled row ends included as segments of their own; ``position_resets``
    the places where position ids start again at 0; ``doc_ids`` and ``pieces``
    name the segments, an unfilled row end being piece -1 of no document.  Every document is followed by
    one end token and cut only if it is longer than a row; joining its pieces
    gives back all its ids.  Null and empty texts are a single end token.
    """
    tokenizer = file_bytes(docs.sparkSession, tokenizer_path)
    return docs.select("doc_id", "text").mapInArrow(_matrices(tokenizer, capacity), SCHEMA)


def document_matrices(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Matrices of 2048-token rows for all documents; ``tokenizers`` is the vocabulary folder."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_matrices(documents(spark, sf_dir), f"{folder}/{VOCABULARY}")
