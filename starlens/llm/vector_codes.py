"""Vector codes: each part of a vector becomes the index of its nearest codebook entry, by ball k-means.

An entry and the parts assigned to it form a ball. Only entries nearer than twice
the ball's radius can take a part over; they are the ball's neighbours. Parts
closer to their entry than half way to the nearest neighbour stay without a look.
Rings around that core, one for each further neighbour, say with how many
neighbours a part has to be compared. The result equals that of comparing every
part with every entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from starlens.plans.workspace import materialize

#: Largest size of a scaled component, so that sums of squares stay whole numbers of 64 bits.
LIMIT = 1 << 24
#: Parts compared with all entries at once.
ROWS_AT_ONCE = 4096


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry, in whole numbers."""
    out = np.zeros((len(parts), len(entries)), np.int64)
    for own, other in zip(parts.T, entries.T):
        step = own[:, None] - other
        out += step * step
    return out


def nearest_of_all(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of each part's nearest entry, the lower one of equals."""
    blocks = [squared_distances(parts[lo:lo + ROWS_AT_ONCE], entries).argmin(axis=1)
              for lo in range(0, len(parts), ROWS_AT_ONCE)]
    return np.concatenate([np.zeros(0, np.int64), *blocks])


def nearest_by_balls(parts: np.ndarray, entries: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The same as ``nearest_of_all``, given the entry that each part belonged to before the entries moved."""
    codes = own.copy()
    away = ((parts - entries[own]) ** 2).sum(axis=1)
    between = squared_distances(entries, entries)
    order = np.lexsort([away, own])
    ends = np.searchsorted(own[order], np.arange(len(entries) + 1))
    for entry in np.unique(own):
        ball = order[ends[entry]:ends[entry + 1]]  # from the centre outwards
        by_distance = np.argsort(between[entry], kind="stable")
        neighbours = by_distance[(by_distance != entry) & (between[entry][by_distance] <= 4 * away[ball[-1]])]
        rings = np.searchsorted(between[entry][neighbours], 4 * away[ball], side="right")
        start = np.searchsorted(rings, 1)  # the stable core ends here
        while start < len(ball):
            reach = min(len(neighbours), 2 * rings[start])
            stop = np.searchsorted(rings, reach, side="right")
            rows, rivals = ball[start:stop], np.sort(np.append(neighbours[:reach], entry))
            codes[rows] = rivals[nearest_of_all(parts[rows], entries[rivals])]
            start = stop
    return codes


def _edges(width: int, parts: int) -> list[tuple[int, int]]:
    at = [width * i // parts for i in range(parts + 1)]
    return list(zip(at, at[1:]))


def _integers(column: pa.Array, scale: int, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(values * scale), -LIMIT, LIMIT).astype(np.int64).reshape(-1, width)


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width).astype(np.int64)


def _binary(matrix: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(kind)], pa.binary())


def _moved(state: DataFrame, books: list[np.ndarray], edges: list[tuple[int, int]]) -> list[np.ndarray]:
    """Each entry at the mean of its parts, rounded down; an unused one stays."""
    width, entries = edges[-1][1], len(books[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(edges), entries), np.int64)
        total = np.zeros((entries, width), np.int64)
        for batch in batches:
            numbers, codes = _matrix(batch.column(0), "<i4", width), _matrix(batch.column(1), "u1", len(edges))
            for p, (lo, hi) in enumerate(edges):
                count[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(total[:, lo:hi], codes[:, p], numbers[:, lo:hi])
        part, entry = np.nonzero(count)
        sums = [total[e, slice(*edges[p])] for p, e in zip(part, entry)]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                          pa.array(sums, pa.list_(pa.int64()))], ["part", "entry", "count", "sums"])

    sums = state.select("numbers", "codes").mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
    each = sums.select("part", "entry", "count", F.posexplode("sums").alias("at", "sum"))
    # one row for each component of the codebooks
    rows = each.groupBy("part", "entry", "at").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count")).collect()
    moved = [book.copy() for book in books]
    for r in rows:
        moved[r["part"]][r["entry"], r["at"]] = r["sum"] // r["count"]
    return moved


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                   scale: int = 256) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all ``vectors`` (vec_id, vector, any other columns), and the codebook of each part.

    Components are scaled and rounded down to whole numbers (beyond 2^24 they
    count as that). The vectors with the smallest ids are the first entries,
    fewer than ``entries`` if there are fewer. ``code`` lists a vector's entry
    indexes, two hex digits each, and ``error`` is its squared distance to them.
    Vectors that are null or empty, that hold null or non-finite components, or whose length
    differs from that of the smallest id take no part. Rows without an id are
    encoded and repeated rows stay; input columns named code or error are
    replaced. A length that ``parts`` does not divide is cut as evenly as possible.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    smallest = [F.asc_nulls_last("vec_id"), "vector"]
    first = kept.orderBy(*smallest).select(F.size("vector")).first()
    width = first[0] if first else parts
    kept = kept.where(F.size("vector") == width)
    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    rows = kept.select(F.struct(*others).alias("row"), F.col("vector").cast("array<double>").alias("vector"))
    start = np.array([r["vector"] for r in kept.orderBy(*smallest).limit(entries).select("vector").collect()], float)
    numbers = np.clip(np.floor(start.reshape(-1, width) * scale), -LIMIT, LIMIT).astype(np.int64)
    edges = _edges(width, parts)
    books = [numbers[:, lo:hi] for lo, hi in edges]
    row = rows.schema["row"]
    stored = StructType([row, StructField("numbers", BinaryType()), StructField("codes", BinaryType())])

    def first_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _integers(batch.column(1), scale, width)
            codes = np.stack([nearest_of_all(numbers[:, lo:hi], book) for (lo, hi), book in zip(edges, books)], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(numbers, "<i4"), _binary(codes, "u1")], stored.names)

    def next_codes(books: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers, own = _matrix(batch.column(1), "<i4", width), _matrix(batch.column(2), "u1", parts)
                codes = np.stack([nearest_by_balls(numbers[:, lo:hi], book, own[:, p])
                                  for p, ((lo, hi), book) in enumerate(zip(edges, books))], axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _binary(codes, "u1")], stored.names)
        return run

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, codes = _matrix(batch.column(1), "<i4", width), _matrix(batch.column(2), "u1", parts)
            nearest = np.concatenate([book[codes[:, p]] for p, book in enumerate(books)], axis=1)
            text = pa.array([c.hex() for c in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), text, pa.array(((numbers - nearest) ** 2).sum(axis=1))],
                                             ["row", "code", "error"])

    state = materialize(rows.mapInArrow(first_codes, stored))
    for _ in range(rounds):
        books = _moved(state, books, edges)
        state = materialize(state.mapInArrow(next_codes(books), stored))
    coded = state.mapInArrow(errors, StructType([row, StructField("code", StringType()), StructField("error", LongType())]))
    return coded.select(*[F.col("row")[c].alias(c) for c in others], "code", "error"), books
