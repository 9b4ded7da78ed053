"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vigil.llm.merges import Merger
from vigil.llm.tables import documents
from vigil.llm.tokens import Encoder, file_bytes
from vigil.llm.words import slices

RANKS = "byte_bpe_multi_50k.tiktoken"


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype(np.int32)))


@functools.lru_cache(1)
def rank_encoder(ranks: bytes) -> Encoder:
    """The encoder for a rank file; a worker process keeps it from task to task."""
    return Encoder(Merger(ranks).encode_pieces)


@functools.lru_cache(1)
def _token_bytes(ranks: bytes) -> list[bytes]:
    tokens = {int(i): base64.b64decode(t) for t, i in map(bytes.split, ranks.splitlines())}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _encoding(ranks: bytes):
    """Batches of doc_id and text to batches of doc_id and token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(*encoder.encode(part.column("text")))], ["doc_id", "ids"])

    return run


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and the token ids of each whole text (array ``ids``); null and empty texts have none."""
    ranks = file_bytes(docs.sparkSession, ranks_path)
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_encoding(ranks), "doc_id long, ids array<int>")


def _id_lists(column: pa.Array) -> list[list[int]]:
    """The ids of each row as plain integers; null counts as none."""
    flat, ends = column.flatten().to_numpy().tolist(), np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


def _decoding(ranks: bytes):
    """Adds the bytes that each row's ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks)
        for batch in batches:
            decoded = [b"".join(map(table.__getitem__, ids)) for ids in _id_lists(batch.column("ids"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return run


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The columns of ``encoded`` and the bytes that its ``ids`` stand for (column ``decoded``)."""
    ranks = file_bytes(encoded.sparkSession, ranks_path)
    return encoded.mapInArrow(_decoding(ranks), f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, decoded = _id_lists(batch.column("ids")), batch.column("decoded").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_digests(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the bytes decoded from them.

    Ids and decoded bytes never leave the worker that makes them.
    """
    ranks = file_bytes(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/{RANKS}")
    docs = documents(spark, sf_dir).selectExpr("cast(doc_id as long) as doc_id", "text")
    encode, decode = _encoding(ranks), _decoding(ranks)
    return docs.mapInArrow(lambda batches: _digests(decode(encode(batches))), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
