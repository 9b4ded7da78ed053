"""Packing of tokenized documents into sequences of a fixed length, planned on the histogram of piece lengths."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.patterns import plan_sequences
from vigil.llm.tables import documents, stored
from vigil.llm.tokens import file_bytes, library_encoder
from vigil.llm.words import slices

VOCABULARY = "byte_bpe_50k.json"
END = 0
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, but for the first of a longer document."""
    first = total if total <= capacity else (total - 1) % capacity + 1
    return [(0, first), *((s, capacity) for s in range(first, total, capacity))]


def _pieces(tokenizer: bytes, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[a:b], np.uint32(END)).astype("<u4")
                    rows += [(doc_id, k, s, n, zlib.crc32(own[s : s + n])) for k, (s, n) in enumerate(cut(len(own), capacity))]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return run


def _placed(plan: np.ndarray):
    """Look up the place of each piece from its rank among the pieces of its length."""
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    length, rank, _, sequence, offset = plan[order].T
    keys = (length << 44) + rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + ranks, "right") - 1
            own = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(sequence[at] + ranks - rank[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document, followed by one end token, into as few sequences as possible.

    Returns one row per piece: doc_id, piece, start and length (in tokens),
    ids_crc32, sequence_id and offset.  Only documents longer than ``capacity``
    are cut.  Null and empty texts are a single end token; rows that repeat a
    doc_id are packed each on its own.

    Only the histogram of piece lengths (``capacity`` numbers) reaches the
    driver, and the plan's size depends on the capacity alone.  Pieces of equal
    length are interchangeable, so each finds its place from its rank, counted
    within buckets so that a frequent length doesn't end up in one task.
    """
    spark = docs.sparkSession
    tokenizer = file_bytes(spark, tokenizer_path)
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, capacity), _PIECES), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    plan = plan_sequences(histogram)

    buckets = 16 + int(histogram.sum()) // 20_000
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("n", F.row_number().over(within)).join(firsts, ["length", "bucket"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, (F.col("first") + F.col("n") - 1).alias("rank")).mapInArrow(
        _placed(plan), f"{_PIECES}, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens; ``tokenizers`` is the vocabulary folder."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, sf_dir), f"{folder}/{VOCABULARY}")
