"""Token ids as ORC files: run-length encoded integers, row indexes, Bloom filters on document ids.

Files and their rows ascend by doc_id. Readers split files by stripe, and a
search for a few documents skips the stripes and row groups whose statistics or
Bloom filter rule them out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.tokens import encode_text, token_lists

#: Texts handed on at once, so that a worker's memory doesn't depend on how long the texts are.
TEXTS_AT_ONCE = 256


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                      stripe_bytes: int = 64 << 20, row_group: int = 1000) -> None:
    """Encode (doc_id, text) and write (doc_id, ids), each document closed by ``end_id``.

    Null and empty texts become the end id alone. Rows without a doc_id come
    first; rows that repeat one follow each other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                ids = [encode_text(t.as_py(), tokenizer) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), token_lists(ids, end_id)], ["doc_id", "ids"])

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(encode, "doc_id long, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", row_group).option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, ids) of all documents, or of the given ones through the files' indexes."""
    stored = spark.read.orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(list(doc_ids)))


def token_digests(stored: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_crc32): the ids' count and the CRC-32 of them as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            at, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            crc = [zlib.crc32(values[lo:hi]) for lo, hi in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at), pa.int64()),
                                              pa.array(crc, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"])

    return stored.select("doc_id", "ids").mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long")
