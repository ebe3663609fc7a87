"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are cut into more blocks than bits may differ, so any close pair
agrees on several whole blocks. Distinct fingerprints are joined on those block
combinations, and the Hamming distance decides. A group that shares blocks may
be huge (a page copied with small edits): it is dealt into pairs of chunks of
bounded size, and each pair yields links that join what is close, never all
pairs. No candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlens.llm.components import connected_components
from starlens.llm.joins import join_spread
from starlens.plans.workspace import materialize

BITS = 64
#: Fingerprints of one group that one task compares with each other, at most twice this many at once.
CHUNK_ROWS = 4096
_shingle_hash = partial(xxh64_intdigest, seed=42)


def simhash(text: str | None, words: int = 3) -> int:
    """Fingerprint of the text's ``words``-word shingles (ASCII lower case), unsigned; 0 without words.

    A bit is set when more than half of the shingles' XXH64 values have it. A
    text with fewer words is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(_shingle_hash, shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of all combinations of blocks on which a pair within ``max_bits`` may agree, as signed longs."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints that close ones connect: one for each but the first of a connected set."""
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    left, links = np.arange(len(ids)), []
    while left.size > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and left.size:
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= max_bits
            if near.any():
                hit, left = left[near], left[~near]
                links += [(int(ids[root]), int(i)) for i in ids[hit]]
                reached += hit.tolist()
    return links


def link_fingerprints(prints: DataFrame, max_bits: int, blocks: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Links (a, b) that connect close fingerprints; ``prints`` has distinct (print, id)."""
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits, blocks)])
    keyed = (prints.select("print", "id", F.posexplode(masks).alias("combination", "mask"))
             .select("print", "id", "combination", F.col("print").bitwiseAND(F.col("mask")).alias("shared")))
    shared = keyed.groupBy("combination", "shared").count().where("count > 1").select(
        "combination", "shared", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    # both tables grow with the documents, so neither is broadcast through the driver
    groups = (keyed.join(shared.hint("merge"), ["combination", "shared"]).withColumn("chunk", chunk).withColumn("other", other)
              .groupBy("combination", "shared", F.least("chunk", "other"), F.greatest("chunk", "other"))
              .agg(F.collect_list(F.struct("print", "id")).alias("members")).select("members"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            start, flat = members.offsets.to_numpy(), members.values
            prints = flat.field(0).to_numpy(zero_copy_only=False).view(np.uint64)
            ids = flat.field(1).to_numpy(zero_copy_only=False)
            found = [x for lo, hi in zip(start, start[1:]) for x in close_links(prints[lo:hi], ids[lo:hi], max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return groups.mapInArrow(links, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and component_id is the smallest doc_id that links reach. Empty
    and null texts have fingerprint zero and are linked like others. A null
    doc_id names nobody: such a row links its group like others and gets its
    component_id, null when nobody in the group has an id. Repeated rows stay.
    """
    marked, placed = _placed(documents, words, max_bits, blocks)
    return join_spread(marked, placed.hint("merge"), ["print"], "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _text_key(text: str) -> Column:
    """Tells texts apart without carrying them; null and empty are two texts."""
    return F.struct(F.xxhash64(text), F.octet_length(text), F.crc32(F.col(text).cast("binary")))


def _placed(documents: DataFrame, words: int, max_bits: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key, print) of every row, and (print, group, component_id) of every fingerprint."""
    of_texts = F.pandas_udf(lambda s: pd.Series(s.map(lambda t: simhash(t, words)).astype("uint64").astype("int64")), "long")
    marked = materialize(documents.select("doc_id", _text_key("text").alias("text_key"), of_texts("text").alias("print")))
    prints = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    # fingerprints stand for themselves, so those of rows without an id link others too
    links = link_fingerprints(prints.select("print", F.col("print").alias("id")), max_bits, blocks)
    grouped = prints.join(connected_components(links).hint("merge"), F.col("print") == F.col("vertex"), "left").select(
        "print", F.coalesce("component", "print").alias("group"), "doc_id")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return marked, join_spread(grouped, smallest.hint("merge"), ["group"], "print").select("print", "group", "component_id")


def one_of_each(documents: DataFrame, words: int = 3, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """``documents`` without near-duplicates: of each linked group one document stays, that with the smallest doc_id.

    Rows that share this doc_id are told apart by their texts, and of rows equal
    in both one stays. Rows without a doc_id come last in their group; null and empty texts form a group like others.
    """
    marked, placed = _placed(documents, words, max_bits, blocks)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = (join_spread(marked, placed.hint("merge"), ["print"], "doc_id").groupBy("group").agg(first)
            .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_text")))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "doc_id",
                            _text_key("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    copies = Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    return (rows.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(copies))
            .where("copy = 1").select("row.*"))
